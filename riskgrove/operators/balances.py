"""Balance reconciliation within and between transactions. Balances are treated as unrecorded when both are zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrove.functions.numbers import is_finite, round_to_cents
from riskgrove.operators.joins import HotKeys
from riskgrove.schema import CUSTOMER, KNOWN_TYPES, RECEIVER

_LEDGER_ORDER = ("step", "row_no", "side_no")


def balance_discrepancy() -> Column:
    """Return the sender's actual minus expected closing balance, rounded to cents; null if it can't be determined."""
    expected = "IF(type = 'CASH_IN', oldbalanceOrg + amount, oldbalanceOrg - amount)"
    is_recorded = is_finite("oldbalanceOrg", "newbalanceOrig") & F.expr(
        "oldbalanceOrg != 0 OR newbalanceOrig != 0"
    )
    is_checkable = F.col("type").isin(*KNOWN_TYPES) & is_finite("amount") & is_recorded
    return F.when(is_checkable, round_to_cents(f"newbalanceOrig - {expected}"))


def find_balance_mismatches(transactions: DataFrame) -> DataFrame:
    """Return transactions where the change in the sender's balance doesn't match the amount."""
    return transactions.select(
        "row_no", CUSTOMER, "type", "amount", balance_discrepancy().alias("gap")
    ).filter("gap != 0")


def _ledger_entries(transactions: DataFrame) -> DataFrame:
    """Unpivot transactions into the recorded opening and closing balances of the sender (side 0) and receiver (side 1)."""
    unpivot_sql = f"""stack(2,
        0, {CUSTOMER}, oldbalanceOrg, newbalanceOrig,
        1, {RECEIVER}, oldbalanceDest, newbalanceDest
    ) AS (side_no, account, opening, closing)"""
    return (
        transactions.selectExpr("row_no", "step", unpivot_sql)
        .filter(is_finite("opening", "closing"))
        .filter("account IS NOT NULL AND (opening != 0 OR closing != 0)")
    )


def find_balance_discontinuities(
    transactions: DataFrame, block_bits: int = 18
) -> DataFrame:
    """Return ledger entries whose opening balance differs from the account's previous closing balance.

    To limit skew, a hot account's ledger is partitioned into pages by step and by block of ``2 ** block_bits``
    row numbers, which bounds the page size regardless of the account's volume. Entries are compared within
    their page, and only the first and last entry of each page are compared across pages.
    """
    entries = _ledger_entries(transactions)
    is_hot_key = HotKeys.find(entries, ["account"]).condition
    previous_entry = F.lag(F.struct("row_no", "closing"))
    gap = round_to_cents("opening - previous.closing")

    page_window = Window.partitionBy("account", "page_step", "page_block").orderBy(
        *_LEDGER_ORDER
    )
    with_neighbours = entries.selectExpr(
        "*",
        f"IF({is_hot_key}, step, NULL) AS page_step",
        f"IF({is_hot_key}, shiftright(row_no, {block_bits:d}), NULL) AS page_block",
    ).withColumns(
        {
            "previous": previous_entry.over(page_window),
            "next_row_no": F.lead("row_no").over(page_window),
        }
    )

    # Non-boundary entries are already resolved. Those with a gap pass through the second window, partitioned by row number.
    is_page_boundary = (
        "page_step IS NOT NULL AND (previous IS NULL OR next_row_no IS NULL)"
    )
    cross_page_window = Window.partitionBy("account", "settled_row_no").orderBy(
        *_LEDGER_ORDER
    )
    return (
        with_neighbours.selectExpr(
            "*", f"IF({is_page_boundary}, NULL, row_no) AS settled_row_no"
        )
        .filter(F.isnull("settled_row_no") | (gap != 0))
        .withColumn(
            "previous", F.coalesce("previous", previous_entry.over(cross_page_window))
        )
        .select(
            "row_no",
            F.expr("IF(side_no = 0, 'SENDER', 'RECEIVER') AS side"),
            "account",
            F.col("previous.row_no").alias("previous_row_no"),
            gap.alias("gap"),
        )
        .filter("gap != 0")
    )
