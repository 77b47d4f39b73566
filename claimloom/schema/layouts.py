"""Fixed-width layouts and record keys for the twelve loadable feeds."""

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CLAIM_KEY = (
    "dcn",
    "service_line_nbr",
    "rejection_status_cd",
    "recipient_id",
    "adjudicated_dt",
)
# Fills and adjustments have no status and are treated as accepted, so this key identifies an accepted claim.
ACCEPTED_KEY = ("dcn", "service_line_nbr", "recipient_id", "adjudicated_dt")
ACCEPTED_STATUS = "N"


class Field(NamedTuple):
    """A feed column with its width in characters and its data type."""

    name: str
    width: int
    data_type: DataType

    @property
    def is_typed(self) -> bool:
        """Whether the field is a date or number, and can therefore fail to parse."""
        return not isinstance(self.data_type, StringType)


@dataclass(frozen=True)
class Layout:
    """The fixed-width layout of a feed. Fields are contiguous and start at position 1.

    ``key`` lists the natural key fields; if it is empty, all fields form the key. ``number`` names the
    optional surrogate key column assigned at load time.
    """

    feed: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    number: str | None = None

    @property
    def names(self) -> list[str]:
        """The field names in layout order."""
        return [field.name for field in self.fields]

    @property
    def record_key(self) -> list[str]:
        """The deduplication key: records that match on these fields are duplicates."""
        return list(self.key or self.names)

    @property
    def value_fields(self) -> list[Field]:
        """The non-key fields, which may differ between duplicates."""
        return [field for field in self.fields if field.name not in self.record_key]

    @property
    def width(self) -> int:
        """The total record length in characters."""
        return sum(field.width for field in self.fields)

    @property
    def positions(self) -> list[tuple[Field, int]]:
        """Each field paired with its 1-based start position."""
        return list(
            zip(
                self.fields,
                accumulate((field.width for field in self.fields), initial=1),
            )
        )

    @property
    def typed_positions(self) -> list[tuple[Field, int]]:
        """The date and numeric fields paired with their start positions."""
        return [(field, start) for field, start in self.positions if field.is_typed]

    @property
    def schema(self) -> StructType:
        """The schema of the feed's raw table."""
        surrogate_key = [StructField(self.number, LongType())] if self.number else []
        fields = [StructField(field.name, field.data_type) for field in self.fields]
        return StructType(
            [*surrogate_key, *fields, StructField("release_num", LongType())]
        )


def _text(name: str, width: int) -> Field:
    return Field(name, width, StringType())


def _date_field(name: str) -> Field:
    return Field(name, 10, DateType())


def _money_field(name: str) -> Field:
    return Field(name, 11, DecimalType(13, 2))


def _quantity_field(name: str, width: int) -> Field:
    return Field(name, width, DecimalType(14, 3))


def _integer_field(name: str, width: int) -> Field:
    return Field(name, width, IntegerType())


_CLAIM_KEY_FIELDS = (
    _text("dcn", 15),
    _text("service_line_nbr", 2),
    _text("rejection_status_cd", 1),
    _text("recipient_id", 9),
    _date_field("adjudicated_dt"),
)
_ACCEPTED_KEY_FIELDS = tuple(
    field for field in _CLAIM_KEY_FIELDS if field.name in ACCEPTED_KEY
)

MAIN_CLAIMS = Layout(
    "main_claims",
    (
        *_CLAIM_KEY_FIELDS,
        _date_field("service_from_dt"),
        _date_field("service_thru_dt"),
        _text("catg_of_service_cd", 3),
        _text("record_id_cd", 1),
        _text("provider_id", 12),
        _text("provider_type_cd", 3),
        _text("data_type_cd", 1),
        _text("document_cd", 2),
        _text("payee_id", 16),
        _text("prior_approval_cd", 1),
        _text("provider_npi", 10),
        _money_field("encounter_price_amt"),
        _money_field("net_liability_amt"),
        _text("medicare_bill_provider_taxonomy", 10),
        _text("provider_taxonomy", 10),
        _money_field("provider_charge_amt"),
        _money_field("copay_amt"),
    ),
    key=CLAIM_KEY,
    number="pk",
)

PHARMACY = Layout(
    "pharmacy",
    (
        *_ACCEPTED_KEY_FIELDS,
        _date_field("service_from_dt"),
        _text("catg_of_service_cd", 3),
        _text("record_id_cd", 1),
        _text("provider_id", 12),
        _text("provider_type_cd", 3),
        _text("data_type_cd", 1),
        _text("document_cd", 2),
        _text("payee_id", 16),
        _text("prior_approval_cd", 1),
        _text("national_drug_cd", 11),
        _integer_field("drug_days_supply_nbr", 3),
        _quantity_field("drug_quan_allow", 10),
        _text("drug_specific_therapeutic_class_cd", 3),
        _text("primary_care_provider_id", 12),
        _text("provider_npi", 10),
        _text("prescribing_practitioner_id", 12),
        _text("prescription_nbr", 12),
        _text("compound_cd", 1),
        _text("refill_nbr", 2),
        _integer_field("nbr_refills_auth", 2),
        _text("drug_daw_cd", 1),
        _date_field("prescription_dt"),
        _text("prescribing_last_name", 15),
        _text("label_name", 30),
        _text("generic_cd_nbr", 5),
        _text("drug_strength_desc", 10),
        _text("generic_ind", 1),
        _text("generic_sequence_nbr", 6),
        _money_field("encounter_price_amt"),
        _money_field("net_liability_amt"),
        _money_field("copay_amt"),
    ),
    key=ACCEPTED_KEY,
    number="id",
)

ADJUSTMENTS = Layout(
    "adjustments",
    (
        *_ACCEPTED_KEY_FIELDS,
        _money_field("corrected_net_liability_amt"),
        _money_field("delta_net_liability_amt"),
        _text("void_ind", 1),
    ),
)

DIAGNOSIS = Layout(
    "diagnosis",
    (
        *_CLAIM_KEY_FIELDS,
        _text("diag_cd", 8),
        _text("primary_diag_ind", 1),
        _text("trauma_ind", 1),
        _text("diag_prefix_cd", 1),
        _text("poa_claim_cd", 1),
        _text("icd_version", 2),
    ),
    key=(*CLAIM_KEY, "diag_cd", "diag_prefix_cd", "icd_version"),
)

INSTITUTIONAL = Layout(
    "institutional",
    (
        *_CLAIM_KEY_FIELDS,
        _text("bill_type_frequency_cd", 1),
        _text("admission_source_cd", 2),
        _text("admission_type_cd", 1),
        _text("drg_group_cd", 3),
        _text("pricing_cd", 1),
        _date_field("admission_dt"),
        _date_field("discharge_dt"),
        _text("patient_status_cd", 2),
        _text("provider_drg_assigned_cd", 7),
        _text("ub_type_of_bill_cd", 3),
        _text("outpatient_apl_grp", 2),
        _text("apl_proc_group_cd", 5),
        _text("grouper_version_nbr", 3),
        _text("soi_cd", 1),
        _integer_field("inpatient_admissions", 3),
        _integer_field("covered_days", 5),
        _text("admission_diag_cd", 8),
        _text("icd_version", 2),
    ),
    key=CLAIM_KEY,
)

PROFESSIONAL = Layout(
    "nips",
    (
        *_CLAIM_KEY_FIELDS,
        _text("place_of_service_cd", 2),
        _text("referring_practitioner_id", 12),
        _text("originating_place_cd", 3),
        _text("destination_place_cd", 3),
        _quantity_field("allowed_units_quan", 7),
        _quantity_field("total_units_quan", 10),
        _text("special_physician_npi", 10),
        _text("seq_line_nbr", 2),
    ),
    key=CLAIM_KEY,
)

PROCEDURE = Layout(
    "procedure",
    (
        *_CLAIM_KEY_FIELDS,
        _text("proc_cd", 8),
        _text("proc_prefix_cd", 1),
        _date_field("proc_dt"),
        _text("primary_proc_ind", 1),
        _text("proc_modifier_cd1", 2),
        _text("proc_modifier_cd2", 2),
        _text("proc_modifier_cd3", 2),
        _text("proc_modifier_cd4", 2),
        _text("icd_version", 2),
        _text("seq_line_nbr", 2),
    ),
    key=(*CLAIM_KEY, "seq_line_nbr", "proc_cd"),
)

REVENUE = Layout(
    "revenue_codes",
    (
        *_CLAIM_KEY_FIELDS,
        _text("revenue_cd", 4),
        _text("revenue_hcpcs_cd", 8),
        _text("revenue_hcpcs_mod1_cd", 2),
        _text("revenue_hcpcs_mod2_cd", 2),
        _text("revenue_hcpcs_mod3_cd", 2),
        _text("revenue_hcpcs_mod4_cd", 2),
        _text("ndc_number1", 11),
        _quantity_field("ndc_quantity1", 11),
        _text("ndc_number2", 11),
        _quantity_field("ndc_quantity2", 11),
        _text("ndc_number3", 11),
        _quantity_field("ndc_quantity3", 11),
        _money_field("revenue_non_covered_charge_amt"),
        _money_field("revenue_total_charge_amt"),
        _text("seq_line_nbr", 3),
        _text("eapg_cd", 5),
        _text("eapg_type_cd", 2),
        _text("eapg_catg_cd", 2),
    ),
    key=(*CLAIM_KEY, "seq_line_nbr", "revenue_cd"),
)

COMPOUND_DRUGS = Layout(
    "compound_drugs",
    (
        *_ACCEPTED_KEY_FIELDS,
        _text("national_drug_cd", 11),
        _text("compound_disp_unit_cd", 1),
        _text("compound_dosage_form_cd", 2),
        _quantity_field("ingr_quan", 10),
    ),
)

IMMUNIZATION = Layout(
    "immunization",
    (
        _text("recipient_id", 9),
        _date_field("immn_dt"),
        _text("immn_typ", 4),
        _text("imunz_typ_desc", 40),
    ),
)

LEAD_TESTS = Layout(
    "lead_tests",
    (
        _text("recipient_id", 9),
        _text("lab_number", 16),
        _date_field("collected_date"),
        _date_field("birth_date"),
        _text("test_result", 3),
        _text("test_type", 1),
        _text("confirm_level", 3),
        _date_field("confirm_date"),
    ),
)

RECIPIENT_FLAGS = Layout(
    "recipient_flags", (_text("recipient_id", 9), _text("recipient_flag_cd", 2))
)

DETAIL_LAYOUTS = (DIAGNOSIS, INSTITUTIONAL, PROFESSIONAL, PROCEDURE, REVENUE)
CLAIM_LAYOUTS = (MAIN_CLAIMS, PHARMACY, ADJUSTMENTS, *DETAIL_LAYOUTS)
LAYOUTS = (*CLAIM_LAYOUTS, COMPOUND_DRUGS, IMMUNIZATION, LEAD_TESTS, RECIPIENT_FLAGS)
# The vaccine registry extract is part of every delivery, but has no layout and is never loaded.
EXPECTED_FEEDS = tuple(
    sorted([*(layout.feed for layout in LAYOUTS), "vaccine_registry"])
)
