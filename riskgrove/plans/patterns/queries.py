"""Queries that detect money laundering patterns in the transaction history."""

from pyspark.sql import DataFrame, SparkSession

from riskgrove.operators import balances, findings, networks, rules
from riskgrove.plans.in_service import graded_history
from riskgrove.schema import CUSTOMER
from riskgrove.sources.tables import read_history


def smurfing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with many transactions below the reporting threshold within one day."""
    return rules.detect_smurfing(read_history(spark, data_dir))


def layering_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who send transfers to many receivers."""
    return rules.fan_out(read_history(spark, data_dir))


def cashout_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose transactions are mostly cash withdrawals."""
    return rules.find_high_cashout_customers(read_history(spark, data_dir))


def balance_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions where the change in the sender's balance does not match the amount."""
    return balances.find_balance_mismatches(read_history(spark, data_dir))


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance discontinuities between an account's consecutive transactions."""
    return balances.find_balance_discontinuities(read_history(spark, data_dir))


def pass_through_cashouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each withdrawal to a recent transfer into the same account, a typical money mule pattern."""
    return rules.cashouts_after_transfers(read_history(spark, data_dir))


def alert_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each alert from the production model with the patterns it matches."""
    return findings.name_patterns(
        read_history(spark, data_dir), graded_history(spark, data_dir, [CUSTOMER])
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the isolation forest, the pattern rules and the source system's flag against the fraud labels."""
    return findings.backtest(
        read_history(spark, data_dir), graded_history(spark, data_dir, [CUSTOMER])
    )


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the transfer graph, so related suspects can be investigated together."""
    return networks.find_transfer_networks(read_history(spark, data_dir))


def layering_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds forward in time from fraudulent transfers, across any number of hops."""
    return networks.trace_fraud(read_history(spark, data_dir))


def fraud_exposure_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate fraud exposure from known fraudsters through the transfer graph."""
    return networks.compute_fraud_exposure(read_history(spark, data_dir))


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of two or three accounts in the transfer graph."""
    return networks.find_cycles(read_history(spark, data_dir))
