"""Table contracts of the four quarterly release tables.

Each contract gives the raw-to-clean renames and the column roles used by
cleaning and validation. Keys, dates, numerics, categoricals and nullable
columns are all stated with clean names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

TABLES = ["sub", "num", "tag", "pre"]

# Release quarter labels: four digits, the letter q, one digit (any case).
QUARTER_PATTERN = r"^[0-9]{4}[qQ][0-9]$"

PARTITION_COLUMN = "source_quarter"


@dataclass(frozen=True)
class TableContract:
    name: str
    renames: dict[str, str]
    keys: list[str]
    dates: list[str] = field(default_factory=list)
    timestamps: list[str] = field(default_factory=list)
    numerics: list[str] = field(default_factory=list)
    integers: list[str] = field(default_factory=list)
    categoricals: list[str] = field(default_factory=list)
    nullable: list[str] = field(default_factory=list)
    text_numerics: list[str] = field(default_factory=list)

    @property
    def required(self) -> list[str]:
        """Union of the column roles: the columns a table must carry."""
        cols: list[str] = []
        for group in (self.keys, self.dates, self.timestamps, self.numerics, self.categoricals, self.nullable):
            for c in group:
                if c not in cols:
                    cols.append(c)
        return sorted(cols)


SUB = TableContract(
    name="sub",
    renames={
        "adsh": "filing_id",
        "cik": "company_id",
        "name": "company_name",
        "sic": "sic_code",
        "countryba": "country",
        "stprba": "state",
        "cityba": "city",
        "zipba": "zip_code",
        "bas1": "address_line1",
        "bas2": "address_line2",
        "period": "report_period",
        "fy": "fiscal_year",
        "fp": "fiscal_period",
        "filed": "filing_date",
        "form": "form_type",
    },
    keys=["filing_id"],
    dates=["report_period", "filing_date"],
    timestamps=["accepted"],
    numerics=["fiscal_year"],
    integers=["company_id", "sic_code", "fiscal_year", "prevrpt"],
    categoricals=["form_type", "country", "countryinc", "state", "stprinc"],
)

NUM = TableContract(
    name="num",
    renames={
        "adsh": "filing_id",
        "tag": "financial_tag",
        "version": "taxonomy_version",
        "ddate": "report_date",
        "qtrs": "quarters",
        "uom": "unit",
        "segments": "segment",
        "coreg": "co_registrant",
        "value": "reported_value",
    },
    keys=["filing_id", "financial_tag", "taxonomy_version", "report_date", "quarters", "unit"],
    dates=["report_date"],
    numerics=["reported_value", "quarters"],
    integers=["quarters"],
    categoricals=["financial_tag", "taxonomy_version", "unit", "co_registrant"],
    nullable=["co_registrant", "footnote"],
)

TAG = TableContract(
    name="tag",
    renames={
        "tag": "financial_tag",
        "version": "taxonomy_version",
        "custom": "is_custom",
        "abstract": "is_abstract",
        "datatype": "data_type",
        "iord": "balance_type",
        "crdr": "normal_balance",
        "tlabel": "label",
        "doc": "description",
    },
    keys=["financial_tag", "taxonomy_version"],
    integers=["is_custom", "is_abstract"],
    categoricals=["data_type", "normal_balance"],
    nullable=["is_custom"],
)

PRE = TableContract(
    name="pre",
    renames={
        "adsh": "filing_id",
        "report": "report_number",
        "line": "line_number",
        "stmt": "statement_type",
        "inpth": "is_parenthetical",
        "rfile": "report_file",
        "tag": "financial_tag",
        "version": "taxonomy_version",
        "plabel": "presentation_label",
    },
    keys=["filing_id", "report_number", "line_number", "financial_tag"],
    numerics=["line_number", "report_number", "is_parenthetical", "report_file"],
    integers=["report_number", "line_number", "is_parenthetical", "negating"],
    categoricals=["statement_type", "financial_tag", "taxonomy_version"],
    text_numerics=["report_file"],
)

CONTRACTS = {c.name: c for c in (SUB, NUM, TAG, PRE)}

# Clean column order of each table, as the loader writes it.
CLEAN_COLUMNS = {
    "sub": [
        "filing_id", "company_id", "company_name", "sic_code", "country", "state", "city", "zip_code",
        "address_line1", "address_line2", "fye", "form_type", "report_period", "fiscal_year",
        "fiscal_period", "filing_date", "accepted", "prevrpt", "countryinc", "stprinc", "instance",
        "source_quarter",
    ],
    "num": [
        "filing_id", "financial_tag", "taxonomy_version", "report_date", "quarters", "unit", "segment",
        "co_registrant", "reported_value", "footnote", "source_quarter",
    ],
    "tag": [
        "financial_tag", "taxonomy_version", "is_custom", "is_abstract", "data_type", "balance_type",
        "normal_balance", "label", "description", "source_quarter",
    ],
    "pre": [
        "filing_id", "report_number", "line_number", "statement_type", "is_parenthetical", "report_file",
        "financial_tag", "taxonomy_version", "presentation_label", "negating", "source_quarter",
    ],
}
