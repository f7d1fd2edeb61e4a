"""Column names and types of the transactions, requests, labels and saved models."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LABEL = "is_high_risk"
# Random seed for all sampling: splits, centroid initialisation and bootstrap samples.
SEED = 42
LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"

# Schema of a CSV export record, with fields in file order. Timestamps are UTC.
EXPORT_RECORD = struct(
    transaction_id=STRING,
    customer_id=STRING,
    start_time=TIME,
    amount=DOUBLE,
    txn_value=DOUBLE,
    provider_id=STRING,
    product_id=STRING,
    product_category=STRING,
    channel_id=STRING,
    pricing_strategy=INT,
    fraud_result=INT,
    country_code=INT,
    currency_code=STRING,
)
TRANSACTION = StructType([*EXPORT_RECORD, StructField("load_date", DATE)])

# CSV export header: the source system's column names for the fields above.
EXPORT_HEADER = (
    "TransactionId,CustomerId,TransactionStartTime,Amount,Value,ProviderId,ProductId,"
    "ProductCategory,ChannelId,PricingStrategy,FraudResult,CountryCode,CurrencyCode"
)

CATEGORY_COLUMNS = (
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "pricing_strategy",
)

# Scoring request field names as sent by callers, in schema order: measures, then counts.
REQUEST_MEASURES = (
    "Amount_sum",
    "Amount_mean",
    "Amount_std",
    "Amount_min",
    "Amount_max",
    "Value_sum",
    "Value_mean",
    "Value_std",
    "Value_min",
    "Value_max",
    "Hour_mean",
    "Hour_std",
    "Day_mean",
    "Day_std",
    "Month_mean",
    "Month_std",
    "WeekDay_mean",
    "WeekDay_std",
    "DayOfYear_mean",
    "DayOfYear_std",
)
# Maps each category count field in a request to its transaction column and value.
REQUEST_CATEGORIES = {
    "ProviderId_ProviderId_1": ("provider_id", "ProviderId_1"),
    "ProviderId_ProviderId_4": ("provider_id", "ProviderId_4"),
    "ProviderId_ProviderId_5": ("provider_id", "ProviderId_5"),
    "ProviderId_ProviderId_6": ("provider_id", "ProviderId_6"),
    "ProductId_ProductId_10": ("product_id", "ProductId_10"),
    "ProductId_ProductId_15": ("product_id", "ProductId_15"),
    "ProductId_ProductId_3": ("product_id", "ProductId_3"),
    "ProductId_ProductId_6": ("product_id", "ProductId_6"),
    "ProductCategory_airtime": ("product_category", "airtime"),
    "ProductCategory_financial_services": ("product_category", "financial_services"),
    "ChannelId_ChannelId_2": ("channel_id", "ChannelId_2"),
    "ChannelId_ChannelId_3": ("channel_id", "ChannelId_3"),
    "PricingStrategy_2": ("pricing_strategy", "2"),
    "PricingStrategy_4": ("pricing_strategy", "4"),
}
REQUEST_COUNTS = (*REQUEST_CATEGORIES, "Transaction_Count")
REQUEST_FIELDS = REQUEST_MEASURES + REQUEST_COUNTS

# Tables and saved models use lowercase request field names.
REQUEST_TYPES = {
    name.lower(): LONG if name in REQUEST_COUNTS else DOUBLE for name in REQUEST_FIELDS
}
REQUEST_FEATURES = tuple(REQUEST_TYPES)

LABELLED_TYPES = {
    **REQUEST_TYPES,
    "providerid_providerid_2": LONG,
    "productid_productid_17": LONG,
    "channelid_channelid_5": LONG,
    "fraudresult_sum": LONG,
    "fraudresult_mean": DOUBLE,
}
LABELLED_FEATURES = tuple(LABELLED_TYPES)

# Maps category count names in requests and labelled customers to the feature pipeline's names.
_GENERATED_FEATURE_NAMES = {
    **{
        name.lower(): "_".join(category)
        for name, category in REQUEST_CATEGORIES.items()
    },
    "providerid_providerid_2": "provider_id_ProviderId_2",
    "productid_productid_17": "product_id_ProductId_17",
    "channelid_channelid_5": "channel_id_ChannelId_5",
}


def built_name(feature: str) -> str:
    """Return the generated name of a feature; category counts use ``<column>_<value>``."""
    return _GENERATED_FEATURE_NAMES.get(feature, feature)
