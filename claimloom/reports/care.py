"""Longitudinal reports on patient care.

Each report first aggregates claims to one row per patient and day, so window partitions and arrays are
bounded by the number of calendar days, regardless of a patient's claim volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    map_from_entries,
    max_by,
    nullif,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
    year,
)

from claimloom.functions.money import sum_cost, safe_divide, total
from claimloom.functions.values import to_sorted_csv, digits_as_int
from claimloom.operators.cohorts import (
    DEFAULT_CRITERIA,
    CohortCriteria,
    count_evidence,
    only_ruled_codes,
)
from claimloom.operators.details import DetailTable
from claimloom.operators.risk import (
    count_acute_days,
    event_type,
    highest_priority_event,
)

READMISSION_DAYS = 30
FOLLOW_UP_DAYS = 30
EPISODE_DAYS = 30


def _is_within_days(days_column: str, max_days: int) -> Column:
    return coalesce(col(days_column) <= max_days, lit(False))


def _is_outpatient_visit() -> Column:
    return (col("category1") == "NIPS") & (col("category2") == "OUTPATIENT_VISIT")


def cohort_entry_dates(
    claims: DataFrame,
    diagnoses: DetailTable,
    rules: DataFrame,
    criteria: CohortCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Return the first qualifying date and number of exits due to later exclusion codes, per patient and rule group."""
    cohort_keys = ["recipient_id", "group_name"]
    service_date = col("service_from_dt")
    dated_diagnoses = only_ruled_codes(diagnoses, rules).of(
        claims.filter(service_date.isNotNull())
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy(service_date)
    qualifies = col("qualifies")
    is_exit = col("qualified_before") & ~col("qualifies")
    return (
        count_evidence(dated_diagnoses, rules, by=["service_from_dt"])
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("inclusions", "exclusions")
            }
        )
        .withColumn("qualifies", criteria.is_met())
        .withColumn(
            "qualified_before", lag(qualifies, default=False).over(cumulative_window)
        )
        .groupBy(*cohort_keys)
        .agg(
            F.min(when(qualifies, service_date)).alias("entry_date"),
            count_if(is_exit).cast("int").alias("exits"),
            F.max(when(is_exit, service_date)).alias("last_exit_date"),
            max_by(qualifies, service_date).alias("is_member"),
        )
        .dropna(subset="entry_date")
    )


def inpatient_stays(claims: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent inpatient claims into stays and compute the days to the next admission."""
    patient_window = Window.partitionBy("recipient_id").orderBy("service_from_dt")
    max_prior_end_date = F.max("last_day").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_stay = datediff("service_from_dt", max_prior_end_date) <= 1
    next_admission = lead("admit_date").over(
        Window.partitionBy("recipient_id").orderBy("admit_date")
    )
    return (
        claims.filter((col("record_id_cd") == "I") & col("service_from_dt").isNotNull())
        .groupBy("recipient_id", "service_from_dt")
        .agg(
            F.max(greatest("service_from_dt", "service_thru_dt")).alias("last_day"),
            count("*").alias("claims"),
            sum_cost().alias("cost"),
        )
        .withColumn(
            "opens_stay", when(is_same_stay, None).otherwise(col("service_from_dt"))
        )
        .withColumn("admit_date", F.max("opens_stay").over(patient_window))
        .groupBy("recipient_id", "admit_date")
        .agg(
            F.max("last_day").alias("discharge_date"),
            total("claims").alias("claims"),
            sum_cost("cost").alias("cost"),
        )
        .withColumn("days_to_next", datediff(next_admission, "discharge_date"))
        .withColumn("readmitted", _is_within_days("days_to_next", READMISSION_DAYS))
    )


def acute_follow_up(categorized_claims: DataFrame) -> DataFrame:
    """Each acute event with the patient's first professional outpatient visit after it ended.

    Events and visits are put on one timeline per patient, which is read backwards; no pairs are formed.
    """
    service_date = col("service_from_dt")
    is_visit = _is_outpatient_visit()
    patient_days = (
        categorized_claims.filter(
            service_date.isNotNull() & (is_visit | event_type().isNotNull())
        )
        .groupBy("recipient_id", service_date)
        .agg(
            highest_priority_event().alias("event"),
            F.min(when(is_visit, col("pk"))).alias("visit_pk"),
        )
    )
    # A day can have both an event and a visit. Visits on an event's end date are treated as earlier, so are not follow-ups.
    is_event = col("is_event")
    timeline = (
        patient_days.withColumn("is_event", explode(lit([False, True])))
        .filter(
            when(is_event, col("event").isNotNull()).otherwise(
                col("visit_pk").isNotNull()
            )
        )
        .withColumn(
            "end_date",
            greatest(service_date, when(is_event, col("event.service_thru_dt"))),
        )
    )
    lookahead_window = Window.partitionBy("recipient_id").orderBy(
        desc("end_date"), desc("is_event")
    )
    visit = when(~is_event, struct(service_date.alias("visit_date"), "visit_pk"))
    return (
        timeline.withColumn("next", F.min(visit).over(lookahead_window))
        .filter(is_event)
        .select(
            "recipient_id",
            service_date,
            "event.event_type",
            "end_date",
            "next.visit_pk",
            "next.visit_date",
        )
        .withColumn("days_to_visit", datediff("visit_date", "end_date"))
        .withColumn("within_30_days", _is_within_days("days_to_visit", FOLLOW_UP_DAYS))
    )


def _accumulate_episode_starts(openings: Column, event: Column) -> Column:
    """Append ``event`` to the episode starts in ``openings`` unless it falls within the latest episode."""
    is_same_episode = (
        datediff(event["day"], try_element_at(openings, lit(-1))["day"]) < EPISODE_DAYS
    )
    return when(is_same_episode, openings).otherwise(array_append(openings, event))


def acute_episodes(events: DataFrame, claims: DataFrame) -> DataFrame:
    """Group each patient's acute events into 30-day episodes, with the count and cost of all claims in each.

    An episode starts at the first event after the previous episode ends. Each start depends on all earlier
    episodes, so the starts are computed with an array aggregate over the patient's date-sorted events.
    """
    service_date = col("service_from_dt").alias("day")
    offset = col("offset")
    empty_events = array().cast("array<struct<day:date,event_type:string>>")

    def build_episode(start_event: Column) -> Column:
        episode_events = F.filter(
            "events",
            lambda event: datediff(event["day"], start_event["day"]).between(
                0, EPISODE_DAYS - 1
            ),
        )
        return struct(
            start_event["day"].alias("start_date"),
            map_from_entries(episode_events).alias("types"),
        )

    episodes = (
        events.groupBy("recipient_id")
        .agg(
            sort_array(collect_list(struct(service_date, "event_type"))).alias("events")
        )
        .withColumn(
            "episodes",
            transform(
                aggregate("events", empty_events, _accumulate_episode_starts),
                build_episode,
            ),
        )
        .select("recipient_id", posexplode_outer("episodes").alias("index", "episode"))
    )
    episode_days = (
        episodes.select(
            "recipient_id", (col("index") + 1).alias("episode_no"), "episode.*"
        )
        .withColumn("offset", explode(sequence(lit(0), lit(EPISODE_DAYS - 1))))
        .withColumn("day", date_add("start_date", offset))
        .withColumns(
            {
                "event_type": col("types")[col("day")],
                "opening_type": col("types")[col("start_date")],
            }
        )
    )
    daily_claims = claims.groupBy("recipient_id", service_date).agg(
        count("*").alias("claims"), sum_cost().alias("cost")
    )
    return (
        episode_days.join(daily_claims, ["recipient_id", "day"], "left")
        .groupBy("recipient_id", "episode_no", "start_date", "opening_type")
        .agg(
            *count_acute_days(),
            total("claims").alias("claims"),
            sum_cost("cost").alias("cost")
        )
    )


def medication_coverage(fills: DataFrame) -> DataFrame:
    """Compute the proportion of days covered (PDC) per patient and drug class, carrying early refills forward.

    Subtract the cumulative prior days' supply from each fill date. The running maximum of the result increases
    by exactly the length of each supply gap, so the carryover needs only two window aggregations.
    """
    therapy_keys = ["recipient_id", "drug_class"]
    fill_date = col("service_from_dt")
    days_supply = col("drug_days_supply_nbr")
    cumulative_window = Window.partitionBy(*therapy_keys).orderBy(fill_date)
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        fills.withColumnRenamed("drug_specific_therapeutic_class_cd", "drug_class")
        .filter(fill_date.isNotNull() & (days_supply > 0) & (col("drug_class") != ""))
        .groupBy(*therapy_keys, fill_date)
        .agg(count("*").alias("fills"), F.sum(days_supply).alias("days"))
        .withColumn(
            "gapless_start",
            unix_date(fill_date)
            - (F.sum("days").over(cumulative_window) - col("days")),
        )
        .withColumn(
            "gap",
            greatest(
                col("gapless_start") - F.max("gapless_start").over(preceding_window),
                lit(0),
            ),
        )
        .groupBy(*therapy_keys)
        .agg(
            F.sum("fills").alias("fills"),
            F.min(fill_date).alias("first_day"),
            (F.sum("days") + F.sum("gap")).alias("span_days"),
            F.sum("days").alias("covered_days"),
            F.max("gap").cast("int").alias("longest_gap"),
        )
        .withColumn("coverage", safe_divide(col("covered_days"), col("span_days")))
    )


def continuity_of_care(categorized_claims: DataFrame, min_visits: int = 3) -> DataFrame:
    """Measure provider continuity for each patient-year with at least ``min_visits`` outpatient visits.

    A visit is a distinct provider and service date. ``continuity`` is the probability that two visits were with the
    same provider (Bice and Boxerman, 1977). ``usual_share`` is the most-visited provider's share of visits.
    """
    patient_year_keys = ["recipient_id", "service_year"]
    visits = col("visits")
    usual_provider = F.min(struct(-visits, "provider_id"))["provider_id"]
    return (
        categorized_claims.filter(_is_outpatient_visit())
        .filter("provider_id <> '' AND service_from_dt IS NOT NULL")
        .groupBy(
            "recipient_id", year("service_from_dt").alias("service_year"), "provider_id"
        )
        .agg(count_distinct("service_from_dt").alias("visits"))
        .groupBy(*patient_year_keys)
        .agg(
            F.sum(visits).alias("visits"),
            count("*").alias("providers"),
            usual_provider.alias("usual_provider_id"),
            safe_divide(F.max(visits), F.sum(visits)).alias("usual_share"),
            safe_divide(
                F.sum(visits * (visits - 1)), F.sum(visits) * (F.sum(visits) - 1)
            ).alias("continuity"),
        )
        .filter(visits >= min_visits)
    )


def screening_status(
    roster: DataFrame,
    doses: DataFrame,
    lead_tests: DataFrame,
    recipient_flags: DataFrame,
) -> DataFrame:
    """Summarize vaccine doses, lead tests and recipient flags for each roster patient. Duplicate records count once."""
    vaccine_summary = (
        doses.dropna(subset="immn_dt")
        .groupBy("recipient_id")
        .agg(
            count_distinct("immn_dt", "immn_typ").alias("vaccine_doses"),
            F.max("immn_dt").alias("last_vaccine_dt"),
        )
    )
    lead_level = coalesce(
        digits_as_int(col("confirm_level")), digits_as_int(col("test_result"))
    )
    test_count = count_distinct(nullif("lab_number", lit("")))
    lead_summary = lead_tests.groupBy("recipient_id").agg(
        test_count.alias("lead_tests"), F.max(lead_level).alias("highest_lead_level")
    )
    flag_summary = (
        recipient_flags.filter(col("recipient_flag_cd") != "")
        .groupBy("recipient_id")
        .agg(to_sorted_csv(collect_set("recipient_flag_cd")).alias("flags"))
    )
    status = roster.select("recipient_id")
    for summary in (vaccine_summary, lead_summary, flag_summary):
        status = status.join(summary, "recipient_id", "left")
    return status.fillna({"vaccine_doses": 0, "lead_tests": 0, "flags": ""})
