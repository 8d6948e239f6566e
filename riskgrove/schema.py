"""Column names and types shared across jobs."""

CUSTOMER = "nameOrig"
RECEIVER = "nameDest"

# Transaction columns. Spelling and order match the upstream payment system.
TRANSACTION_COLUMNS = {
    "step": "int",
    "type": "string",
    "amount": "double",
    "nameOrig": "string",
    "oldbalanceOrg": "double",
    "newbalanceOrig": "double",
    "nameDest": "string",
    "oldbalanceDest": "double",
    "newbalanceDest": "double",
    "isFraud": "tinyint",
    "isFlaggedFraud": "tinyint",
}
OPTIONAL_COLUMN = "isFlaggedFraud"
REQUIRED_COLUMNS = tuple(
    name for name in TRANSACTION_COLUMNS if name != OPTIONAL_COLUMN
)
MONEY_COLUMNS = tuple(
    name for name, dtype in TRANSACTION_COLUMNS.items() if dtype == "double"
)
TEXT_COLUMNS = tuple(
    name for name, dtype in TRANSACTION_COLUMNS.items() if dtype == "string"
)
KNOWN_TYPES = ("PAYMENT", "CASH_OUT", "CASH_IN", "TRANSFER", "DEBIT")

# A live feed message is a transaction without its fraud label.
FEED_COLUMNS = {
    "txn_id": "bigint",
    "received_at": "timestamp",
    **{name: dtype for name, dtype in TRANSACTION_COLUMNS.items() if name != "isFraud"},
}
FEED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEED_COLUMNS.items())

# Behavioural features of a customer. Order matters: a forest references them by index.
CUSTOMER_FEATURES = (
    "total_transactions",
    "avg_amount",
    "max_amount",
    "total_amount",
    "std_amount",
    "avg_balance_before",
    "avg_balance_delta",
    "cashout_count",
    "transfer_count",
    "cashout_ratio",
    "unique_destinations",
)
RECEIVER_FEATURES = (
    "total_transactions",
    "unique_senders",
    "transfer_count",
    "total_amount",
    "max_amount",
    "avg_balance_gain",
)

LABEL = "is_real_fraud"
RISK_LEVELS = ("NORMAL", "LOW", "MEDIUM", "HIGH")
RESULT_COLUMNS = (
    CUSTOMER,
    *CUSTOMER_FEATURES,
    "is_anomaly",
    "risk_score",
    "risk_level",
)
