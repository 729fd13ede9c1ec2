"""Reconstruct conversations from quoted replies using only built-in Spark functions.

Mail and forum archives often lack reply headers, but a reply quotes its parent. Each message is split by quote
depth, and its sentences are normalised and hashed so that trimmed and re-wrapped quotes still match. Quoted
sentences are joined to their source messages to find each reply's parent. The reply tree is then split into
linear conversations: a message's first reply continues its conversation, and each later reply starts a branch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.expressions import expand_struct, let, text_of
from tierhouse.operators.skew import aggregate_for_skew_join
from tierhouse.session import settings
from tierhouse.sources.files import Folder
from tierhouse.sources.scratch import materialize, temporary_folder

_QUOTE_MARKS = r"^[ \t]*+>[> \t]*+"

# Matches the end of an attribution line, such as "On Monday, Ann wrote:".
_ATTRIBUTION = r"(?iu)\b(?:wrote|writes|said|a écrit|escribió|schrieb[^:]{0,80}) ?:\s*$"

_SENTENCE_END = r"[.!?]\s|[。！？]|\n\s*\n"
_NOT_A_WORD = r"[^\p{L}\p{N}]+"

# Weight of a sentence with a single source message. Sentences with multiple sources have weight 1.
_UNIQUE_SENTENCE_WEIGHT = 10

# Pointer jumps between materializations. A chain of n messages takes log n / log 4 iterations.
_JUMPS_PER_ITERATION = 3

# Each iteration materializes its result, so its shuffle files can be cleaned up.
_ITERATION_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def link_replies(
    messages: DataFrame,
    scope: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per distinct message, with its conversation position and with quoted text removed.

    Quotes are matched against earlier messages in the same `scope`, such as a mailing list or thread of any size.
    Messages are ordered by the `order` column, a timestamp or number. The parent is chosen by lowest quote depth,
    then highest total weight of quoted sentences, then recency. A sentence with multiple source messages is
    attributed to the earliest and has a lower weight.

    The output has the four input columns plus `message_id`, `parent_id` and `parent_order` (null without a parent),
    `conversation_id` (the id of the conversation's first message), the zero-based `position`, and `copies`.

    Duplicate rows are collapsed and counted in `copies`. Null scopes form their own group, null order values sort
    first, and ties are broken by id. A message with no matching quotes, including a null or empty message, starts
    a new conversation.
    """
    columns = {
        "scope": F.col(scope),
        "order": F.col(order),
        "role": F.col(role),
        "text": text_of(text),
    }
    with temporary_folder(messages.sparkSession) as scratch_dir, settings(
        messages.sparkSession, _ITERATION_CONF
    ):
        checkpoint = partial(materialize, within=scratch_dir)
        parsed = checkpoint(
            _parse_messages(
                messages.select(
                    *(column.alias(name) for name, column in columns.items())
                )
            )
        )
        parents = checkpoint(_find_parents(parsed))
        positions = checkpoint(
            parents.drop("sent").join(
                _find_chain_heads(parents, scratch_dir), "id", "left"
            )
        )
        dedup_aggs = [F.any_value(name).alias(name) for name in columns]
        linked = (
            parsed.groupBy("id")
            .agg(*dedup_aggs, F.count("*").alias("copies"))
            .join(positions, "id", "left")
        )
        return materialize(
            linked.select(
                *(
                    F.col(name).alias(output_name)
                    for name, output_name in zip(columns, (scope, order, role, text))
                ),
                F.hex("id").alias("message_id"),
                F.hex("parent.id").alias("parent_id"),
                F.col("parent.order").alias("parent_order"),
                F.hex(F.coalesce("head", "id")).alias("conversation_id"),
                F.coalesce("distance", F.lit(0)).alias("position"),
                "copies",
            )
        )


def build_conversations(
    linked: DataFrame, max_turns: int = 64, role: str = "role", text: str = "text"
) -> DataFrame:
    """Group `link_replies` output into chats with `conversation_id`, `part`, `branches_from` and ordered `messages`.

    Each message is a struct of `role` and `content`. Conversations longer than `max_turns` messages are split into
    parts numbered from 0. `branches_from` is the parent id of the part's first message, if any.
    """
    message = F.struct(F.col(role).alias("role"), F.col(text).alias("content"))
    turns = F.sort_array(
        F.collect_list(F.struct("position", "parent_id", message.alias("said")))
    )
    parts = linked.groupBy(
        "conversation_id", F.floor(F.col("position") / max_turns).alias("part")
    )
    return parts.agg(
        turns[0]["parent_id"].alias("branches_from"), turns["said"].alias("messages")
    )


def split_by_quote_depth(text: Column) -> Column:
    """Group consecutive lines with the same quote depth into structs of `depth` and `passage`.

    Quote markers and attribution lines are removed.
    """

    def parse_line(line: Column) -> Column:
        def split_quote_prefix(prefix: Column) -> Column:
            depth = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
            return F.struct(
                depth.alias("depth"),
                F.substr(line, F.length(prefix) + 1).alias("words"),
            )

        return let(F.regexp_extract(line, _QUOTE_MARKS, 0), split_quote_prefix)

    def group_lines(lines: Column) -> Column:
        def depth_at(index: Column) -> Column:
            return F.get(lines, index)["depth"]

        def strip_attribution(index: Column) -> Column:
            next_index = F.when(
                F.trim(F.get(lines, index + 1)["words"]) == "", index + 2
            ).otherwise(index + 1)
            is_attribution = (depth_at(next_index) > depth_at(index)) & lines[index][
                "words"
            ].rlike(_ATTRIBUTION)
            return F.when(is_attribution, "").otherwise(lines[index]["words"])

        def build_passage(first: Column, last: Column) -> Column:
            passage = F.array_join(
                F.transform(F.sequence(first, last), strip_attribution), "\n"
            )
            return F.struct(depth_at(first).alias("depth"), passage.alias("passage"))

        def find_boundaries(offset: int) -> Column:
            indices = F.sequence(F.lit(0), F.size(lines) - 1)
            return F.filter(
                indices,
                lambda index: ~depth_at(index).eqNullSafe(depth_at(index + offset)),
            )

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_passage)

    return let(F.transform(F.split(text, r"\r\n?|\n"), parse_line), group_lines)


def _sentence_hashes(passage: Column) -> Column:
    """Return a passage's distinct sentence hashes, ignoring case and non-alphanumeric characters."""
    sentences = F.split(F.lower(passage), _SENTENCE_END)
    normalised = F.array_remove(
        F.transform(
            sentences, lambda sentence: F.regexp_replace(sentence, _NOT_A_WORD, "")
        ),
        "",
    )
    return F.array_distinct(
        F.transform(normalised, lambda sentence: F.xxhash64(sentence))
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into an `id` shared by duplicates, its unquoted `text`, and sentence hashes by quote level."""

    def hash_level(level: Column) -> Column:
        return F.struct(
            level["depth"].alias("depth"),
            _sentence_hashes(level["passage"]).alias("hashes"),
        )

    def extract_text_and_hashes(levels: Column) -> Column:
        unquoted = F.filter(levels, lambda level: level["depth"] == 0)["passage"]
        trimmed = F.transform(
            unquoted,
            lambda passage: F.regexp_replace(passage, r"^\s+|(?<!\s)\s++\z", ""),
        )
        hashed = F.transform(levels, hash_level)
        return F.struct(
            F.array_join(F.array_remove(trimmed, ""), "\n\n").alias("text"),
            hashed.alias("levels"),
        )

    message_id = F.unhex(
        F.md5(
            F.to_json(F.struct("scope", F.col("order").cast("string"), "role", "text"))
        )
    )
    parsed_body = let(split_by_quote_depth(F.col("text")), extract_text_and_hashes)
    return messages.select(
        message_id.alias("id"), "scope", "order", "role", expand_struct(parsed_body)
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return the `id`, `sent` sort key and `parent` sort key of each message that quotes an earlier one."""
    levels = parsed.select(
        "scope", F.struct("order", "id").alias("sent"), F.inline("levels")
    )
    sentences = levels.select("*", F.explode("hashes").alias("hash")).withColumn(
        "sentence", F.struct("scope", "hash")
    )
    unquoted = sentences.filter(F.col("depth") == 0)
    weight = F.when(F.min("sent") == F.max("sent"), _UNIQUE_SENTENCE_WEIGHT).otherwise(
        1
    )
    sources = aggregate_for_skew_join(
        unquoted, ["sentence"], F.min("sent").alias("parent"), weight.alias("weight")
    )
    candidates = (
        sentences.filter(F.col("depth") > 0)
        .join(sources, "sentence")
        .filter(F.col("parent") < F.col("sent"))
        .groupBy("sent", "parent", "depth")
        .agg(F.sum("weight").alias("weight"))
    )
    best_parent = F.max(F.struct(-F.col("depth"), "weight", "parent"))["parent"]
    return (
        candidates.groupBy("sent")
        .agg(best_parent.alias("parent"))
        .select("sent.id", "sent", "parent")
    )


def _find_chain_heads(parents: DataFrame, scratch_dir: Folder) -> DataFrame:
    """Use pointer jumping to find, for each first reply, the `head` of its first-reply chain and the `distance` to it."""
    first_replies = parents.groupBy(F.col("parent.id").alias("head")).agg(
        F.min("sent")["id"].alias("id")
    )
    pointers = materialize(
        first_replies.withColumn("distance", F.lit(1).cast("long")), scratch_dir
    )
    max_distance = 1
    while not pointers.filter(F.col("distance") == max_distance).isEmpty():
        next_hops = pointers.select(
            F.col("id").alias("head"), F.struct("head", "distance").alias("next")
        )
        # Only pointers at the current maximum distance can advance further.
        converged = pointers.filter(F.col("distance") < max_distance)
        active = pointers.filter(F.col("distance") == max_distance)
        for _ in range(_JUMPS_PER_ITERATION):
            head = F.coalesce("next.head", "head")
            hop_distance = F.coalesce("next.distance", F.lit(0))
            active = active.join(next_hops, "head", "left").select(
                head.alias("head"),
                "id",
                (F.col("distance") + hop_distance).alias("distance"),
            )
        pointers = materialize(converged.unionByName(active), scratch_dir)
        max_distance = max_distance * (_JUMPS_PER_ITERATION + 1)
    return pointers
