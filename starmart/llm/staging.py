"""Intermediate results of the corpus operators, kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.plans.warehouse import stage
from starmart.plans.workspace import new_run_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a frame below the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running.
    """
    return stage(df, new_run_folder(df.sparkSession, label))
