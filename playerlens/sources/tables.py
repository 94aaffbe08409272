"""Reading the stored tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playerlens.sources.specs import BONUS, BET, RECHARGE, USER, WITHDRAW


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a table folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in too few splits over all cores.

    A table stored as a few big row groups gives a scan with a few tasks, and
    every row-wise parse above it runs on those tasks only. Such a scan is
    redistributed round-robin once; a scan of many files (the usual case at
    scale) is returned as it is.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class RawExports:
    """The five raw export tables plus the file ledger."""

    users: DataFrame
    deposits: DataFrame
    withdrawals: DataFrame
    bets: DataFrame
    bonuses: DataFrame
    ledger: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawExports":
        return cls(
            users=read_table(spark, data_dir, USER.table),
            deposits=read_table(spark, data_dir, RECHARGE.table),
            withdrawals=read_table(spark, data_dir, WITHDRAW.table),
            bets=balanced(read_table(spark, data_dir, BET.table)),
            bonuses=read_table(spark, data_dir, BONUS.table),
            ledger=read_table(spark, data_dir, "file_ledger"),
        )

    def where_loaded(self, condition) -> "RawExports":
        """Keep the export rows whose load columns satisfy ``condition`` (ledger kept whole)."""
        return RawExports(
            users=self.users.where(condition),
            deposits=self.deposits.where(condition),
            withdrawals=self.withdrawals.where(condition),
            bets=self.bets.where(condition),
            bonuses=self.bonuses.where(condition),
            ledger=self.ledger,
        )
