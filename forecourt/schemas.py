"""Explicit schemas for every layer. No job relies on schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension. Its table and key column names are derived from ``name``."""

    name: str
    label: str | None = None
    """The sales column holding a member's display name. Its value can differ between sales."""
    derived: tuple[str, ...] = ()
    """Attributes derived from the business key alone."""

    @property
    def table(self) -> str:
        """The name of the gold table."""
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return f"dim_{self.name}_key"

    @property
    def id(self) -> str:
        """The business key column."""
        return f"{self.name}_id"

    @property
    def base_columns(self) -> list[str]:
        """The non-derived columns: the business key and the label, if any."""
        return [self.id, self.label] if self.label else [self.id]

    @property
    def schema(self) -> StructType:
        """The schema of the gold table."""
        return build_schema(
            **{self.key: LONG},
            **dict.fromkeys([*self.base_columns, *self.derived], TEXT),
        )


BRANCH = Dimension("branch", label="branch_name")
DEALER = Dimension("dealer", label="dealer_name")
MODEL = Dimension("model", derived=("model_category",))
BOOKING_DATE = Dimension("date")
DIMENSIONS = (BRANCH, DEALER, MODEL, BOOKING_DATE)

SALES_SCHEMA = build_schema(
    branch_id=TEXT,
    dealer_id=TEXT,
    model_id=TEXT,
    revenue=LONG,
    units_sold=LONG,
    date_id=TEXT,
    sale_day=INT,
    sale_month=INT,
    sale_year=INT,
    branch_name=TEXT,
    dealer_name=TEXT,
)
SALES_COLUMNS = SALES_SCHEMA.fieldNames()
MEASURES = ["revenue", "units_sold"]
ID_COLUMNS = [dimension.id for dimension in DIMENSIONS]
FACT_KEYS = [dimension.key for dimension in DIMENSIONS]

# Maps CSV header names, in their usual order, to sales columns.
CSV_MAPPING = {
    "Branch_ID": "branch_id",
    "Dealer_ID": "dealer_id",
    "Model_ID": "model_id",
    "Revenue": "revenue",
    "Units_Sold": "units_sold",
    "Date_ID": "date_id",
    "Day": "sale_day",
    "Month": "sale_month",
    "Year": "sale_year",
    "BranchName": "branch_name",
    "DealerName": "dealer_name",
}
# Source files also include the vehicle make, which is not ingested.
CSV_HEADER = [*CSV_MAPPING, "Product_Name"]

CSV_LINES_SCHEMA = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
CSV_QUARANTINE_SCHEMA = build_schema(
    file_name=TEXT, line_no=LONG, reason=TEXT, bad_field=TEXT, line_text=TEXT
)
DELIVERIES_SCHEMA = build_schema(file_name=TEXT, fingerprint=TEXT)
LANDED_SCHEMA = build_schema(build_schema(file_name=TEXT), SALES_SCHEMA)
WATERMARK_SCHEMA = build_schema(last_load=TEXT)
BRONZE_SCHEMA = build_schema(SALES_SCHEMA, batch_name=TEXT)
ENRICHMENT_SCHEMA = build_schema(model_category=TEXT, revenue_per_unit=DOUBLE)
SILVER_SCHEMA = build_schema(SALES_SCHEMA, ENRICHMENT_SCHEMA)
FACT_SCHEMA = build_schema(
    revenue=LONG,
    units_sold=LONG,
    revenue_per_unit=DOUBLE,
    **dict.fromkeys(FACT_KEYS, LONG),
)
STORED_FACT_SCHEMA = build_schema(FACT_SCHEMA, date_block=LONG)
