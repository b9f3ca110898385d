"""Audit-log reviews and chat-log jobs.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.operators import audit, conversations
from shiftlens.session import job_folder
from shiftlens.sources.tables import read_table


def audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole audit log, newest first, ranked, with its record count."""
    return audit.audit_history(read_table(spark, tables_dir, "audit_log"))


def audit_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: distinct changes, cells and records touched."""
    return audit.audit_user_activity(read_table(spark, tables_dir, "audit_log"))


def audit_cell_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edited cell: its last logged value as of the end of June 2024 and its change count."""
    return audit.audit_cell_history(read_table(spark, tables_dir, "audit_log"))


def conversation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation: message counts by role and intent, first and last message time."""
    return conversations.conversation_stats(read_table(spark, tables_dir, "chat_turns"))


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions to the assistant that got no answer or only an error."""
    return conversations.unanswered_questions(read_table(spark, tables_dir, "chat_turns"))


def chat_prompt_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intent, temperature, context and prompt for every user message.

    The prompt table is written for the batch model call and read back.
    """
    prompts = conversations.prompt_batch(read_table(spark, tables_dir, "chat_turns"))
    path = f"{job_folder(spark, 'chat_prompts')}/prompts"
    prompts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
