"""Table layouts of the four source extracts.

A :class:`TableSpec` names a table's stored columns (in file order) with their
stored Spark types, its key, the columns schema validation requires and the
numeric columns screened for outliers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LINEAGE_COLUMNS = ("_source_file", "_ingested_at")
ROW_ORDER = "_row_order"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    required: tuple[str, ...]
    outlier_columns: tuple[str, ...] = ()
    label: str = ""
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _TYPES[t](), True) for n, t in self.columns])


_TYPES = {"bigint": T.LongType, "int": T.IntegerType, "string": T.StringType,
          "double": T.DoubleType, "timestamp": T.TimestampType}


# Stored layout of the catalogue extract, in file order.
PRODUCT = TableSpec(
    name="product",
    columns=(
        ("ProductID", "bigint"), ("Name", "string"), ("ProductNumber", "string"),
        ("MakeFlag", "int"), ("FinishedGoodsFlag", "int"), ("Color", "string"),
        ("SafetyStockLevel", "int"), ("ReorderPoint", "int"),
        ("StandardCost", "string"), ("ListPrice", "string"), ("Size", "string"),
        ("SizeUnitMeasureCode", "string"), ("WeightUnitMeasureCode", "string"),
        ("Weight", "string"), ("DaysToManufacture", "int"), ("ProductLine", "string"),
        ("Class", "string"), ("Style", "string"), ("ProductSubcategoryID", "bigint"),
        ("ProductModelID", "bigint"), ("SellStartDate", "string"),
        ("SellEndDate", "string"), ("DiscontinuedDate", "string"),
        ("rowguid", "string"), ("ModifiedDate", "string"),
    ),
    keys=("ProductID",),
    required=("ProductID", "Name", "ProductNumber", "StandardCost", "ListPrice",
              "SellStartDate", "ModifiedDate"),
    outlier_columns=("StandardCost", "ListPrice", "Weight"),
    label="product",
)

CUSTOMER = TableSpec(
    name="customer_account",
    columns=(
        ("CustomerID", "bigint"), ("PersonID", "bigint"), ("StoreID", "bigint"),
        ("TerritoryID", "bigint"), ("AccountNumber", "string"), ("rowguid", "string"),
        ("ModifiedDate", "string"),
    ),
    keys=("CustomerID",),
    required=("CustomerID", "TerritoryID", "AccountNumber", "ModifiedDate"),
    label="customer",
)

ORDER_HEADER = TableSpec(
    name="order_header",
    columns=(
        ("SalesOrderID", "bigint"), ("RevisionNumber", "int"), ("OrderDate", "string"),
        ("DueDate", "string"), ("ShipDate", "string"), ("Status", "int"),
        ("OnlineOrderFlag", "int"), ("SalesOrderNumber", "string"),
        ("PurchaseOrderNumber", "string"), ("AccountNumber", "string"),
        ("CustomerID", "bigint"), ("SalesPersonID", "bigint"), ("TerritoryID", "bigint"),
        ("BillToAddressID", "bigint"), ("ShipToAddressID", "bigint"),
        ("ShipMethodID", "bigint"), ("CreditCardID", "bigint"),
        ("CreditCardApprovalCode", "string"), ("CurrencyRateID", "bigint"),
        ("SubTotal", "string"), ("TaxAmt", "string"), ("Freight", "string"),
        ("TotalDue", "string"), ("Comment", "string"), ("rowguid", "string"),
        ("ModifiedDate", "string"),
    ),
    keys=("SalesOrderID",),
    required=("SalesOrderID", "OrderDate", "CustomerID", "SubTotal", "TaxAmt",
              "Freight", "TotalDue"),
    label="header",
)

ORDER_LINE = TableSpec(
    name="order_line",
    columns=(
        ("SalesOrderID", "bigint"), ("SalesOrderDetailID", "bigint"),
        ("CarrierTrackingNumber", "string"), ("OrderQty", "int"), ("ProductID", "bigint"),
        ("SpecialOfferID", "bigint"), ("UnitPrice", "string"),
        ("UnitPriceDiscount", "string"), ("LineTotal", "string"), ("rowguid", "string"),
        ("ModifiedDate", "string"),
    ),
    keys=("SalesOrderID", "SalesOrderDetailID"),
    required=("SalesOrderID", "SalesOrderDetailID", "ProductID", "OrderQty",
              "UnitPrice", "UnitPriceDiscount", "LineTotal"),
    outlier_columns=("UnitPrice", "LineTotal"),
    label="detail",
)

SOURCES = (PRODUCT, CUSTOMER, ORDER_HEADER, ORDER_LINE)
SOURCE_BY_NAME = {spec.name: spec for spec in SOURCES}

# Parsed types of text columns after cleaning.
MONEY = "decimal(18,4)"
LINE_TOTAL = "decimal(24,6)"
DISCOUNT = "decimal(10,4)"
WEIGHT = "decimal(10,2)"

# Type each numeric text column takes when cleaned; checks and profiles parse
# the same way, so a value too large for its column is missing everywhere.
PARSED_TYPES = {
    "StandardCost": MONEY, "ListPrice": MONEY, "Weight": WEIGHT,
    "SubTotal": MONEY, "TaxAmt": MONEY, "Freight": MONEY, "TotalDue": MONEY,
    "UnitPrice": MONEY, "UnitPriceDiscount": DISCOUNT, "LineTotal": LINE_TOTAL,
}
# A decimal wide enough to hold every parsed column side by side.
COMMON_DECIMAL = "decimal(38,12)"

PRODUCT_FEED_COLUMNS = ("line_id", "file_name", "line_no", "line")
PRODUCT_EDIT_FIELDS = (
    "Name", "ProductNumber", "MakeFlag", "FinishedGoodsFlag", "Color",
    "SafetyStockLevel", "ReorderPoint", "StandardCost", "ListPrice", "Weight",
    "DaysToManufacture", "SellEndDate",
)
