"""Batch preparation of analyst chat logs for model calls, and per-conversation stats.

Messages are keyed by ``(conv_id, turn)``; a message stored twice counts once.
Each user message is classified by keyword (capabilities, data or casual) and
gets the transcript of the up to six messages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.columns import classify_intent

ASSISTANT_ROLES = ("model", "assistant")
CONTEXT_MESSAGES = 6

# Model instructions per intent, placed before the conversation context.
CAPABILITIES_INSTRUCTION = (
    "The user asks what this assistant can do. Answer for this tool only: it reads the plant's shift "
    "records and can report output, efficiency, yield, waste and downtime by day, product, shift or "
    "operator. Offer one or two example questions. "
)
DATA_INSTRUCTION = (
    "Answer from the plant's shift records alone. Name the period and the figures you used, keep tables "
    "short, and say which records are missing when they do not settle the question."
)
CASUAL_INSTRUCTION = (
    "Reply briefly and in a friendly tone. Bring up plant figures only when they are asked for."
)
CONTEXT_HEADER = "\n\n--- CONVERSATION CONTEXT ---\n"
QUESTION_HEADER = "\n\n--- USER QUESTION: "
DATA_TEMPERATURE = 0.0
OTHER_TEMPERATURE = 0.7


def distinct_messages(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn); stored copies are identical, so any one is kept."""
    return turns.dropDuplicates(["conv_id", "turn"])


def with_intent(messages: DataFrame) -> DataFrame:
    return messages.withColumn("intent", classify_intent("content"))


def conversation_stats(turns: DataFrame) -> DataFrame:
    """Per conversation: messages by role and user messages by intent, first and last time."""
    # Classified first, so that only short labels are shuffled.
    m = distinct_messages(with_intent(turns).drop("content"))
    is_user = F.col("role") == "user"

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    return m.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("messages"),
        count_if(is_user).alias("user_messages"),
        count_if(F.col("role").isin(*ASSISTANT_ROLES)).alias("assistant_messages"),
        count_if(is_user & (F.col("intent") == "capabilities")).alias("capabilities"),
        count_if(is_user & (F.col("intent") == "data")).alias("data"),
        count_if(is_user & (F.col("intent") == "casual")).alias("casual"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )


def _intent_sql(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL THEN 'casual'
      WHEN lower({col}) LIKE '%capabilities%' OR lower({col}) LIKE '%what can you do%'
        OR lower({col}) LIKE '%functionalities%' OR lower({col}) LIKE '%what are you%' THEN 'capabilities'
      WHEN lower({col}) LIKE '%summary%' OR lower({col}) LIKE '%kpi%' OR lower({col}) LIKE '%waste%'
        OR lower({col}) LIKE '%downtime%' OR lower({col}) LIKE '%product%' OR lower({col}) LIKE '%efficiency%'
        OR lower({col}) LIKE '%suggest%' OR lower({col}) LIKE '%data%' OR lower({col}) LIKE '%analyze%' THEN 'data'
      ELSE 'casual' END"""


CONVERSATION_STATS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns),
i AS (SELECT *, {_intent_sql('content')} AS intent FROM m)
SELECT conv_id, count(*) AS messages,
  count(*) FILTER (WHERE role = 'user') AS user_messages,
  count(*) FILTER (WHERE role IN ('model', 'assistant')) AS assistant_messages,
  count(*) FILTER (WHERE role = 'user' AND intent = 'capabilities') AS capabilities,
  count(*) FILTER (WHERE role = 'user' AND intent = 'data') AS data,
  count(*) FILTER (WHERE role = 'user' AND intent = 'casual') AS casual,
  min(sent_at) AS first_at, max(sent_at) AS last_at
FROM i GROUP BY conv_id
"""


def transcript_line(role: str = "role", content: str = "content") -> F.Column:
    """'Assistant: ' or 'User: ' followed by the message text (empty when missing)."""
    speaker = F.when(F.col(role).isin(*ASSISTANT_ROLES), F.lit("Assistant: ")).otherwise(F.lit("User: "))
    return F.concat(speaker, F.coalesce(F.col(content), F.lit("")))


def conversation_context(turns: DataFrame, size: int = CONTEXT_MESSAGES) -> DataFrame:
    """For every user message: (conv_id, turn, content, context) with the ``size`` messages
    before it, oldest first, newline-joined; an empty string when there are none."""
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(-size, -1)
    context = F.array_join(F.collect_list(transcript_line()).over(before), "\n")
    return (distinct_messages(turns).select("conv_id", "turn", "content", "role", context.alias("context"))
            .where(F.col("role") == "user").drop("role"))


def prompt_batch(turns: DataFrame,
                 capabilities_instruction: str = CAPABILITIES_INSTRUCTION,
                 data_instruction: str = DATA_INSTRUCTION,
                 casual_instruction: str = CASUAL_INSTRUCTION,
                 size: int = CONTEXT_MESSAGES) -> DataFrame:
    """Intent, temperature, context and the full prompt for every user message."""
    ctx = conversation_context(turns, size).withColumn("intent", classify_intent("content"))
    instruction = (F.when(F.col("intent") == "capabilities", F.lit(capabilities_instruction))
                   .when(F.col("intent") == "data", F.lit(data_instruction))
                   .otherwise(F.lit(casual_instruction)))
    temperature = F.when(F.col("intent") == "data", F.lit(DATA_TEMPERATURE)).otherwise(
        F.lit(OTHER_TEMPERATURE))
    prompt = F.concat(instruction, F.lit(CONTEXT_HEADER), F.col("context"), F.lit(QUESTION_HEADER),
                      F.coalesce(F.col("content"), F.lit("")))
    return ctx.select("conv_id", "turn", "intent", temperature.alias("temperature"), "context",
                      prompt.alias("prompt"))


CHAT_PROMPT_BATCH_SQL = f"""
WITH m AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns),
c AS (SELECT *, string_agg(CASE WHEN role IN ('model', 'assistant') THEN 'Assistant: ' ELSE 'User: ' END
                           || coalesce(content, ''), chr(10) ORDER BY turn)
                OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS ctx
      FROM m),
u AS (SELECT conv_id, turn, {_intent_sql('content')} AS intent, coalesce(ctx, '') AS context, content
      FROM c WHERE role = 'user')
SELECT conv_id, turn, intent, CASE WHEN intent = 'data' THEN 0.0 ELSE 0.7 END AS temperature, context,
  CASE WHEN intent = 'capabilities' THEN $cap WHEN intent = 'data' THEN $data ELSE $casual END
  || chr(10) || chr(10) || '--- CONVERSATION CONTEXT ---' || chr(10) || context || chr(10) || chr(10)
  || '--- USER QUESTION: ' || coalesce(content, '') AS prompt
FROM u
"""


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


CHAT_PROMPT_BATCH_SQL = (CHAT_PROMPT_BATCH_SQL
                         .replace("$cap", _sql_text(CAPABILITIES_INSTRUCTION))
                         .replace("$data", _sql_text(DATA_INSTRUCTION))
                         .replace("$casual", _sql_text(CASUAL_INSTRUCTION)))


ERROR_PREFIXES = ("AI API Error:", "An unexpected error occurred:")     # how failed replies begin


def unanswered_questions(turns: DataFrame) -> DataFrame:
    """User questions that got no reply, or only failed ones, and were not answered when asked again.

    A question's replies are the assistant's messages up to the user's next one.
    Returns conv_id, turn, user_name, sent_at, content and cause: 'error' or 'no_reply'.
    """
    messages = turns.dropDuplicates(["conv_id", "turn"])
    asked = F.count_if(F.col("role") == "user").over(Window.partitionBy("conv_id").orderBy("turn"))
    reply = F.col("role").isin(*ASSISTANT_ROLES) & F.col("content").isNotNull()
    failed = F.lit(False)
    for prefix in ERROR_PREFIXES:
        failed = failed | F.startswith("content", F.lit(prefix))
    exchanges = messages.withColumn("exchange", asked).where("exchange > 0").groupBy("conv_id", "exchange").agg(
        F.max(F.when(F.col("role") == "user", F.struct("turn", "user_name", "sent_at", "content"))).alias("question"),
        F.coalesce(F.bool_or(reply & ~failed), F.lit(False)).alias("answered"),
        F.coalesce(F.bool_or(reply & failed), F.lit(False)).alias("failed"))
    questions = exchanges.select("conv_id", "question.*", "answered", "failed").where("content is not null")
    answered_at = F.max(F.when(F.col("answered"), F.col("turn"))).over(Window.partitionBy("conv_id", "content"))
    return questions.withColumn("answered_at", answered_at).where(
        "not answered and (answered_at is null or answered_at < turn)").select(
        "conv_id", "turn", "user_name", "sent_at", "content", F.when(F.col("failed"), "error").otherwise("no_reply").alias("cause"))


UNANSWERED_QUESTIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns),
q AS (SELECT m.*, lead(turn) OVER (PARTITION BY conv_id ORDER BY turn) AS next_turn FROM m WHERE role = 'user'),
r AS (SELECT conv_id, turn, starts_with(content, 'AI API Error:') OR starts_with(content, 'An unexpected error occurred:') AS failed
      FROM m WHERE role IN ('model', 'assistant') AND content IS NOT NULL),
a AS (SELECT q.conv_id, q.turn, any_value(q.content) AS content, coalesce(bool_or(NOT r.failed), false) AS answered,
             coalesce(bool_or(r.failed), false) AS failed
      FROM q LEFT JOIN r ON r.conv_id = q.conv_id AND r.turn > q.turn AND (q.next_turn IS NULL OR r.turn < q.next_turn)
      WHERE q.content IS NOT NULL GROUP BY 1, 2)
SELECT q.conv_id, q.turn, q.user_name, q.sent_at, q.content, CASE WHEN a.failed THEN 'error' ELSE 'no_reply' END AS cause
FROM q JOIN a ON a.conv_id = q.conv_id AND a.turn = q.turn
WHERE NOT a.answered AND NOT EXISTS (SELECT 1 FROM a b WHERE b.conv_id = a.conv_id AND b.content = a.content
                                     AND b.turn > a.turn AND b.answered)
"""
