"""Column names and types shared by the whole library."""

from pyspark.sql.types import DecimalType

# The eight business columns every raw transaction table must carry.
BUSINESS_COLUMNS = (
    "Transaction_ID",
    "Date",
    "Customer_ID",
    "Region",
    "Product",
    "Quantity",
    "Unit_Price",
    "Unit_Cost",
)

ORDER_COLUMN = "ingest_seq"
LOADED_COLUMN = "loaded_at"

MONEY = DecimalType(18, 2)
PERCENT = DecimalType(12, 2)

UNKNOWN_REGION = "Unknown"
UNASSIGNED_SEGMENT = "Unassigned"

# Column order of the clean fact table produced from point-of-sale records.
CLEAN_COLUMNS = (
    "ingest_seq",
    "Transaction_ID",
    "Date",
    "Customer_ID",
    "Region",
    "Product",
    "Quantity",
    "Unit_Price",
    "Unit_Cost",
    "Revenue",
    "Cost",
    "Profit",
    "Month",
    "loaded_at",
)
