"""Format conversations as training examples with a loss mask.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are
ignored. Rows are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept.
A null role or text becomes an empty string, rows with a null ``conv_id`` form one conversation,
and empty input produces no examples. Text is never truncated.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from shoptrail.llm.batches import chunked
from shoptrail.llm.chat_template import (
    CHATML,
    ChatTemplate,
    Turn,
    parse_chatml,
    unescape,
)
from shoptrail.llm.documents import text_or_empty
from shoptrail.operators.ranking import running_totals
from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialize

MAX_TURNS = 1024

_EXAMPLE_SCHEMA = (
    "text string,"
    " turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>,"
    " loss_spans array<struct<start: int, end: int>>, rewritten_at int"
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = CHATML,
    trained_roles: Collection[str] = ("assistant",),
    train_on_turn_end: bool = False,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render each conversation as an example with ``text``, ``turns`` spans and ``loss_spans``.

    Loss spans cover the messages of ``trained_roles``, plus their end-of-turn markup if
    ``train_on_turn_end`` is set. If the template rewrites earlier output, ``rewritten_at`` is the
    index of the first turn that triggered a rewrite, and no spans are returned.

    Conversations longer than ``max_turns`` are split into ``n_parts`` examples with a zero-based
    ``part``. No turns are dropped, and no task has to hold or render more than that many at once.
    """
    schema = StructType.fromDDL(_EXAMPLE_SCHEMA)
    example_type = to_arrow_type(schema)

    def format_example(turns: list[dict]) -> tuple:
        text, spans, rewritten_at = template.apply(
            [Turn(t["role"], t["text"]) for t in turns]
        )
        targets = [span for span in spans if span.role in trained_roles]
        loss_spans = [
            (s.text_start, s.end if train_on_turn_end else s.text_end) for s in targets
        ]
        return text, spans, loss_spans, rewritten_at

    @arrow_udf(schema)
    def format_examples(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [format_example(turns.as_py()) for turns in conversations], example_type
        )

    return (
        _assign_turns_to_parts(df, max_turns)
        .groupBy("conversation.conv_id", "part", "n_parts")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select("conv_id", "part", "n_parts", format_examples("turns").alias("example"))
        .select("conv_id", "part", "n_parts", "example.*")
    )


def compute_example_digests(examples: DataFrame) -> DataFrame:
    """Parse ChatML examples and compute checksums for validating them against their source.

    Per conversation, ``turns_sha256`` hashes the role and text of every turn, each followed by a
    newline, and ``loss_sha256`` hashes the unescaped text within the loss spans.
    """
    parts = examples.select("conv_id", "part", "n_parts", "text", "loss_spans")
    # Parts must be hashed in order, but only one needs to be in memory at a time.
    multipart = parts.where("n_parts > 1").repartition("conv_id")
    ordered = parts.where("n_parts = 1").union(
        multipart.sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _assign_turns_to_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Return each ``turn`` as a sortable struct, with its conversation key and part number."""
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    sort_fields = (
        isnull("turn").alias("is_last"),
        "turn",
        role,
        text_or_empty().alias("text"),
    )
    turns = df.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        struct(*sort_fields).alias("turn"),
    )
    single_part_cols = {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    sizes = turns.groupBy("conversation").agg(
        ceil(count("*") / max_turns).alias("n_parts")
    )
    long_conversations = materialize(sizes.where("n_parts > 1"), "long-conversations")
    if long_conversations.isEmpty():
        return turns.withColumns(single_part_cols)

    joined = materialize(
        lookup_join(turns, long_conversations, ["conversation"], "left"), "turns"
    )
    # The last key is a tiebreaker, so even heavily duplicated rows can be range-partitioned.
    sort_keys = [col("conversation"), col("turn"), col("copy")]
    to_split = joined.where("n_parts > 1").withColumn(
        "copy", monotonically_increasing_id()
    )
    ranked, _ = running_totals(to_split, sort_keys, {"rank": lit(1)})
    min_ranks = ranked.groupBy("conversation").agg(F.min("rank").alias("first"))
    multipart = lookup_join(ranked, min_ranks, ["conversation"]).selectExpr(
        "conversation", "turn", f"(rank - first) div {max_turns} AS part", "n_parts"
    )
    return multipart.unionByName(
        joined.where("n_parts IS NULL").withColumns(single_part_cols)
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for chunk in chunked(digests, lambda _: 1, 10_000):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_DIGEST_SCHEMA))
        )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text, turns = part["text"], parse_chatml(part["text"])
        loss_text = "".join(
            unescape(text[s["start"] : s["end"]]) for s in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
