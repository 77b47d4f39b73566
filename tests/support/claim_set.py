"""Row-by-row builder for test source tables. Unspecified fields default to blank or null."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.schema import layouts
from claimloom.schema.code_maps import CODE_MAP_SCHEMA
from claimloom.schema.layouts import CLAIM_KEY, CLAIM_LAYOUTS, Layout

_ROSTER_DATES = (
    "dob",
    "program_date",
    "initial_enrollment_date",
    "engagement_date",
    "randomization_date",
)
_SCHEMAS = {
    **{
        f"raw_{layout.feed}": to_arrow_schema(layout.schema) for layout in CLAIM_LAYOUTS
    },
    "code_maps": to_arrow_schema(CODE_MAP_SCHEMA),
    "feed_lines": pa.schema(
        {
            "line_id": "int64",
            "release_num": "int64",
            "feed": "string",
            "line_text": "string",
        }
    ),
    "release_calendar": pa.schema({"release_num": "int64", "release_date": "date32"}),
    "patient_roster": pa.schema(
        {
            "recipient_id": "string",
            "gender": "string",
            "program_age": "int32",
            **dict.fromkeys(_ROSTER_DATES, "date32"),
            "initial_release": "int64",
        }
    ),
}


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return value


def format_fixed_width(layout: Layout, record: Mapping[str, object]) -> str:
    """Format a record as a fixed-width line."""
    values = (
        "" if record.get(field.name) is None else str(record[field.name])
        for field in layout.fields
    )
    return "".join(
        value.ljust(field.width)
        for value, field in zip(values, layout.fields, strict=True)
    )


def write_map_files(folder: Path) -> str:
    """Write four category mapping CSV files that cover only emergency care."""
    category_columns = "category1,category2,category3"
    emergency_categories = "OUTPATIENT,EMERGENCY,EMERGENCY_OP"
    csv_contents = {
        "procedure": "code,category2",
        "hcpcs": "code,category3",
        "revenue": f"code,{category_columns},category2_rank,category3_rank\n0450,{emergency_categories},1,1",
        "report": f"{category_columns},report_category,visit\n{emergency_categories},ED,1",
    }
    folder.mkdir(exist_ok=True)
    for name, text in csv_contents.items():
        (folder / f"{name}.csv").write_text(f"{text}\n")
    return str(folder)


class ClaimSet:
    """Test data builder for all source tables. Dates may be ISO strings and amounts may be any numeric type."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def add(
        self,
        layout: Layout,
        defaults: Mapping[str, object] | None = None,
        /,
        **fields: object,
    ) -> dict:
        """Add a raw row, taking unspecified fields from ``defaults``. Headers and fills are numbered sequentially."""
        rows = self.tables[f"raw_{layout.feed}"]
        row = {
            field.name: None if field.is_typed else "" for field in layout.fields
        } | {"release_num": 1}
        row |= {name: value for name, value in (defaults or {}).items() if name in row}
        rows.append(
            row | ({layout.number: len(rows) + 1} if layout.number else {}) | fields
        )
        return rows[-1]

    def claim(
        self,
        patient: str = "P1",
        day: object = "2016-06-01",
        price: object = 100,
        **fields: object,
    ) -> dict:
        """An accepted professional claim under a new document number."""
        return self.add(
            layouts.MAIN_CLAIMS, self._new_bill(patient, day, price), **fields
        )

    def fill(
        self,
        patient: str = "P1",
        day: object = "2016-06-01",
        price: object = 10,
        **fields: object,
    ) -> dict:
        """Add a pharmacy claim with a new document control number (DCN)."""
        return self.add(layouts.PHARMACY, self._new_bill(patient, day, price), **fields)

    def detail(
        self, layout: Layout, claim: Mapping[str, object], **fields: object
    ) -> dict:
        """Add a detail or adjustment row for a claim, defaulting to the claim's release."""
        return self.add(
            layout,
            {name: claim.get(name) for name in (*CLAIM_KEY, "release_num")},
            **fields,
        )

    def void(self, claim: Mapping[str, object], release: int) -> dict:
        """Add an adjustment that voids a claim or fill."""
        return self.detail(
            layouts.ADJUSTMENTS, claim, release_num=release, void_ind="Y"
        )

    def correct(
        self, claim: Mapping[str, object], release: int, amount: object
    ) -> dict:
        """Add a price correction for a claim or fill."""
        return self.detail(
            layouts.ADJUSTMENTS,
            claim,
            release_num=release,
            corrected_net_liability_amt=amount,
        )

    def diagnosed(self, patient: str, *codes: str, day: object = "2016-06-01") -> None:
        """Add one claim per diagnosis code for a patient."""
        for code in codes:
            self.detail(
                layouts.DIAGNOSIS,
                self.claim(patient, day),
                diag_cd=code,
                icd_version="10",
            )

    def facility_claim(
        self,
        claim_type: str,
        *revenue_codes: str,
        bill_type: str = "111",
        **fields: object,
    ) -> dict:
        """Add an inpatient (``I``) or outpatient (``O``) claim with facility detail and ``revenue[/hcpcs]`` lines."""
        claim = self.claim(record_id_cd=claim_type, **fields)
        self.detail(layouts.INSTITUTIONAL, claim, ub_type_of_bill_cd=bill_type)
        for line_number, line in enumerate(revenue_codes):
            code, _, hcpcs = line.partition("/")
            self.detail(
                layouts.REVENUE,
                claim,
                seq_line_nbr=str(line_number),
                revenue_cd=code,
                revenue_hcpcs_cd=hcpcs,
            )
        return claim

    def professional_claim(
        self, place_of_service: str, procedures: Mapping[str, str], **fields: object
    ) -> dict:
        """A claim with professional detail, and procedures given as code and sequence number."""
        claim = self.claim(**fields)
        self.detail(layouts.PROFESSIONAL, claim, place_of_service_cd=place_of_service)
        for code, line_number in procedures.items():
            self.detail(
                layouts.PROCEDURE, claim, proc_cd=code, seq_line_nbr=line_number
            )
        return claim

    def patient(self, recipient_id: str, **fields: object) -> None:
        """Add a patient roster row."""
        self.tables["patient_roster"].append({"recipient_id": recipient_id, **fields})

    def release(self, release_num: int, day: object) -> None:
        """Add a release calendar entry."""
        self.tables["release_calendar"].append(
            {"release_num": release_num, "release_date": day}
        )

    def entry(self, map_name: str, code: str | None = None, **fields: object) -> None:
        """Add a code map entry with the next sequential ID."""
        entries = self.tables["code_maps"]
        entries.append(
            {"entry_id": len(entries) + 1, "map_name": map_name, "code": code, **fields}
        )

    def revenue_entry(self, code: str, service: str, rank: int) -> None:
        """Map a revenue code to an outpatient service."""
        ranks = {"category2_rank": rank, "category3_rank": rank}
        self.entry(
            "revenue",
            code,
            category1="OUTPATIENT",
            category2=service,
            category3=f"{service}_OP",
            **ranks,
        )

    def report_entry(
        self, categories: str, report_category: str | None, visit: int | None = 1
    ) -> None:
        """Map three category levels, given as ``a/b/c``, to a report category."""
        levels = dict(
            zip(
                ("category1", "category2", "category3"),
                categories.split("/"),
                strict=True,
            )
        )
        self.entry("report", report_category=report_category, visit=visit, **levels)

    def line(self, release: int, feed: str, text: str) -> None:
        """Append a raw line to a feed."""
        lines = self.tables["feed_lines"]
        lines.append(
            {
                "line_id": 2 * len(lines) + 1,
                "release_num": release,
                "feed": feed,
                "line_text": text,
            }
        )

    def write(self, folder: Path) -> str:
        """Write all tables as Parquet, reversing the rows so that nothing can rely on insertion order."""
        for name, schema in _SCHEMAS.items():
            rows = [
                {key: _cast_value(row[key], schema.field(key).type) for key in row}
                for row in self.tables[name]
            ]
            pq.write_table(
                pa.Table.from_pylist(rows[::-1], schema), folder / f"{name}.parquet"
            )
        return str(folder)

    def deliver(self, folder: Path) -> str:
        """Write the feed lines as one text file per release and feed."""
        lines_by_path = defaultdict(list)
        for line in self.tables["feed_lines"]:
            lines_by_path[folder / str(line["release_num"]) / line["feed"]].append(
                line["line_text"] + "\n"
            )
        for path, lines in lines_by_path.items():
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes("".join(lines).encode("ISO-8859-1"))
        return str(folder)

    def _new_bill(self, patient: str, day: object, price: object) -> dict:
        return {
            "dcn": f"D{len(self.tables['raw_main_claims']) + len(self.tables['raw_pharmacy']):05d}",
            "service_line_nbr": "01",
            "rejection_status_cd": "N",
            "recipient_id": patient,
            "adjudicated_dt": "2016-12-01",
            "service_from_dt": day,
            "service_thru_dt": day,
            "record_id_cd": "N",
            "net_liability_amt": price,
            "encounter_price_amt": 0,
        }
