"""Random source tables generated from small value pools, so that ties, key collisions and edge cases are common."""

import random
from datetime import date, timedelta
from decimal import Decimal

from claimloom.operators.cohorts import CONDITIONS, PREGNANCY_GROUPS
from claimloom.schema import layouts
from claimloom.schema.layouts import CLAIM_KEY, Field, Layout
from tests.support.claim_set import ClaimSet, format_fixed_width

LOADED_RELEASES = (1, 2, 3, 5, 6)
DELIVERED_RELEASES = (7, 8)
_RELEASE_DATES = {
    1: "2015-01-31",
    2: "2015-08-31",
    4: "2016-02-29",
    5: "2016-08-31",
    6: "2016-12-31",
    8: "2017-02-28",
}
_PATIENTS = [f"P{number:02d}" for number in range(24)]
_SKEWED_PATIENT = _PATIENTS[0]
_DIAGNOSES = ["", "a1", *(f"A{number}" for number in range(16))]
_AMOUNTS = [
    None,
    "0.00",
    "-5.25",
    "12.50",
    "12.50",
    "80.00",
    "310.99",
    "9999.99",
    "99999.99",
]
# Synthetic report map that intentionally leaves many categories unmapped.
_REPORT_ENTRIES = [
    ("OUTPATIENT/EMERGENCY/EMERGENCY_OP", "ED", 1),
    ("OUTPATIENT/LABORATORY/LABORATORY_OP", "TESTS", 0),
    ("OUTPATIENT/OUTPATIENT/OUTPATIENT_OP", "OUTPATIENT", 1),
    ("INPATIENT/INPATIENT/INPATIENT_IP", "STAYS", 1),
    ("NIPS/OUTPATIENT_VISIT/OFFICE_VISIT", "OUTPATIENT", 1),
    ("NIPS/OUTPATIENT_VISIT/OTHER_OUTPATIENT_VISIT", "OUTPATIENT", 1),
    ("NIPS/OUTPATIENT_VISIT/TELEPHONE_VISIT", "OUTPATIENT", 0),
    ("NIPS/OTHER/OTHER_PROF", None, None),
]
_FIELD_CHOICES = {
    "rejection_status_cd": ["N"] * 10 + ["Y", ""],
    "record_id_cd": ["I", "I", "O", "O", "O", "N", "N", "N", ""],
    "catg_of_service_cd": ["030", "30", "031", ""],
    "provider_id": ["", "H1", "H1", "H1", "H2", "H3", "h3", "H4", "H5", "H6"],
    "referring_practitioner_id": ["", "H1", "H2", "H3", "H9"],
    "payee_id": [""] * 150 + ["E1", "E2", "E3"],
    "provider_npi": [""] * 150 + ["E1", "N1"],
    "void_ind": ["Y", "", "", "", "N"],
    "diag_cd": _DIAGNOSES,
    "icd_version": ["9", "10", "10", "10", ""],
    "primary_diag_ind": ["Y", "N", ""],
    "ub_type_of_bill_cd": [
        "111",
        "120",
        "129",
        "211",
        "289",
        "811",
        "131",
        "11",
        "1X1",
        "",
    ],
    "place_of_service_cd": ["A", "B", "C", "F", "K", "a", ""],
    "proc_cd": [
        "V1",
        "V1",
        "V1",
        "99441",
        "G0426",
        "H1",
        "M1",
        "C1",
        "L1",
        "D1",
        "U1",
        "v1",
        "",
    ],
    "seq_line_nbr": ["1", "01", "2", "10", "X", ""],
    "revenue_cd": [
        "0001",
        "0001",
        "0450",
        "0450",
        "0450",
        "450",
        "0981",
        "0300",
        "0360",
        "0250",
        "0999",
        "",
    ],
    "revenue_hcpcs_cd": [""] * 8 + ["X1", "X2", "X3", "X4"],
    "national_drug_cd": ["", *(f"{number:05d}" for number in range(14))],
    "drug_days_supply_nbr": [None, -1, 0, 7, 30, 30, 90, 999],
    "label_name": ['ÄSPIRÖL, 1/2" TAB', "A\tB\\C", ""],
    "test_result": ["3", "012", "<1", ""],
    "confirm_level": ["7", "NA", "", ""],
}


class _MessyClaimGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.claims = ClaimSet()
        self.last_service: dict = {}

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def day(self, missing: float = 0.08) -> date | None:
        if self.random.random() < missing:
            return None
        return date(2017, 1, 15) - timedelta(
            days=15 * self.random.randrange(self.pick(30, 30, 120)) + self.pick(0, 1)
        )

    def value(self, field: Field) -> object:
        if field.name in _FIELD_CHOICES:
            return self.pick(*_FIELD_CHOICES[field.name])
        if field.name == "recipient_id":
            return (
                _SKEWED_PATIENT
                if self.random.random() < 1 / 3
                else self.pick("stranger", *_PATIENTS)
            )
        match field.data_type.typeName():
            case "date":
                return self.day()
            case "decimal":
                return (amount := self.pick(*_AMOUNTS[: field.width])) and Decimal(
                    amount
                )
            case "integer":
                return self.pick(None, 0, 3)
        return self.pick("", "A", "A", "B")

    def record(self, layout: Layout, overrides: dict | None = None) -> dict:
        fields = {field.name: self.value(field) for field in layout.fields}
        return fields | {
            name: value for name, value in (overrides or {}).items() if name in fields
        }

    def send(self, layout: Layout, record: dict, release: int) -> None:
        """Add a record to a release and randomly resend it in any release, possibly with different non-key values."""
        while True:
            if release in LOADED_RELEASES:
                self.claims.add(layout, record, release_num=release)
            else:
                self.claims.line(
                    release,
                    layout.feed,
                    self.damage(format_fixed_width(layout, record)),
                )
            if self.random.random() > 0.2:
                return
            release = self.pick(release, release, self.release(layout))
            record = self.pick(
                record,
                self.record(layout, {name: record[name] for name in layout.record_key}),
            )

    def damage(self, line: str) -> str:
        """Corrupt the line with a small probability; otherwise return it unchanged."""
        offset = self.random.randrange(len(line))
        bad_lines = [
            "",
            "  ",
            line[:offset],
            line + "extra",
            line + "  ",
            line[:offset] + "NA" + line[offset + 2 :],
        ]
        return self.pick(*bad_lines) if self.random.random() < 0.08 else line

    def release(self, layout: Layout) -> int:
        return self.pick(
            *DELIVERED_RELEASES,
            *(LOADED_RELEASES if layout in layouts.CLAIM_LAYOUTS else ()),
        )

    def bill(
        self, layout: Layout, child_row_counts: dict[Layout, tuple[int, ...]]
    ) -> None:
        header = self.record(layout, {"dcn": f"D{self.random.randrange(400)}"})
        if header.get("service_thru_dt") and header["service_from_dt"]:
            header["service_thru_dt"] = header["service_from_dt"] + timedelta(
                self.pick(-1, 0, 0, 3, 14, 40)
            )
        if self.random.random() < 0.3:
            header |= self.last_service
        self.last_service = {
            name: header[name]
            for name in ("recipient_id", "provider_id", "service_from_dt")
        }
        claim_key = {name: header.get(name) for name in CLAIM_KEY}
        release = self.release(layout)
        if self.random.random() > 0.04:
            self.send(layout, header, release)
        for child, counts in child_row_counts.items():
            for _ in range(self.pick(*counts)):
                on_time = (
                    child in layouts.DETAIL_LAYOUTS and self.random.random() > 0.15
                )
                self.send(
                    child,
                    self.record(child, claim_key),
                    release if on_time else self.release(child),
                )

    def code_maps(self) -> None:
        add = self.claims.entry
        services = {
            "V": "OUTPATIENT_VISIT",
            "H": "MENTAL_COMMUNITY_HEALTH",
            "C": "CONSULTATION",
            "L": "LABORATORY",
        }
        for code, service_key in zip(
            ["V1", "99441", "G0426", "H1", "M1", "C1", "L1", "V1", None, ""],
            "VVVHHCLLL-",
        ):
            add("procedure", code, category2=services.get(service_key))
        add("procedure", "D1", category2="DENTAL_PROCEDURES")
        for code, service, rank in [
            ("0450", "EMERGENCY", 1),
            ("0300", "LABORATORY", 7),
            ("0450", "OTHER", 5),
        ]:
            self.claims.revenue_entry(code, service, rank)
        add("revenue", "0360", category2="OUTPATIENT_SURGERY", category2_rank=7)
        add("revenue", "0250")
        for code, name in [
            ("X1", "OUTPATIENT_OP"),
            ("X2", "DME_OP"),
            ("X2", "AMBULANCE_OP"),
            ("X3", "UNKNOWN_SET"),
        ]:
            add("hcpcs", code, category3=name)
        for entry in _REPORT_ENTRIES:
            self.claims.report_entry(*entry)
        self.claims.report_entry("OUTPATIENT/EMERGENCY/EMERGENCY_OP", "SHADOWED", None)
        for code in _DIAGNOSES * 2:
            group = self.pick(None, *"GHIJKLMNOP")
            chronic = self.pick(None, 0, 1, 1)
            add(
                "grouper",
                code,
                icd_version=self.pick("9", "10", "10"),
                ccs_category=group,
                chronic_indicator=chronic,
            )
        groups = {
            "primary": [*CONDITIONS, None],
            "pregnancy": PREGNANCY_GROUPS,
            "mental_health": ["a b", "A.B", "SCD"],
        }
        for rule_set, names in groups.items():
            for name in names:
                for incl_excl in ("I", "I", "E", "?"):
                    add(
                        f"rules_{rule_set}",
                        self.pick(None, *_DIAGNOSES),
                        group_name=name,
                        incl_excl=incl_excl,
                    )

    def roster(self) -> None:
        for patient in [*_PATIENTS, "no claims"]:
            date_columns = (
                "dob",
                "program_date",
                "initial_enrollment_date",
                "randomization_date",
            )
            self.claims.patient(
                patient,
                gender=self.pick("Female", "Female", "Female", "female", "Male", None),
                program_age=self.pick(None, 0, 3, 3, 4, 10, 11, 20),
                engagement_date=self.day(missing=0.5),
                initial_release=self.pick(None, 1, 3, 4, 6),
                **{name: self.day() for name in date_columns},
            )


def generate_messy_claims(seed: int, num_claims: int = 900) -> ClaimSet:
    """Generate five loaded and two delivered releases, skewed so that one patient has about a third of all rows."""
    generator = _MessyClaimGenerator(seed)
    generator.code_maps()
    generator.roster()
    for release_num, release_date in _RELEASE_DATES.items():
        generator.claims.release(release_num, release_date)
    adjustment_counts = {layouts.ADJUSTMENTS: (0, 0, 0, 0, 1, 3)}
    detail_counts = {
        layouts.DIAGNOSIS: (0, 1, 2, 4),
        layouts.INSTITUTIONAL: (0, 1, 1, 1),
        layouts.PROFESSIONAL: (0, 1),
        layouts.PROCEDURE: (0, 1, 3),
        layouts.REVENUE: (0, 1, 2, 4),
    }
    for _ in range(num_claims):
        generator.bill(layouts.MAIN_CLAIMS, adjustment_counts | detail_counts)
    for _ in range(num_claims // 3):
        generator.bill(
            layouts.PHARMACY, adjustment_counts | {layouts.COMPOUND_DRUGS: (0, 0, 0, 2)}
        )
    for layout in (
        layouts.IMMUNIZATION,
        layouts.LEAD_TESTS,
        layouts.RECIPIENT_FLAGS,
    ) * 30:
        generator.send(layout, generator.record(layout), DELIVERED_RELEASES[0])
    generator.claims.line(DELIVERED_RELEASES[0], "vaccine_registry", "not|fixed|width")
    generator.claims.line(DELIVERED_RELEASES[1], "stray_notes", "")
    return generator.claims
