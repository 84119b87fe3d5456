"""Reply trees turned into conversations.

Messages point at the message they answer, so one tree can hold many conversations. Its leaves are
ranked by the total score of the way from the root, and each chosen way becomes one formatted text.
Ways are found by self-joins that double their reach: with jumps of 1, 2, 4, ... answers known, a tree
of depth d needs about log2(d) joins, and no row ever carries a whole way.

In a formatted conversation an assistant's turn is ``<s>text</s>`` and any other turn is
``[INST]role\\ntext[/INST]``. These four control strings inside a text get a backslash after their
first character (one more if they have some already), so that reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.tables import saved

ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*/?(?:s>|INST\]))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*/?(?:s>|INST\]))", r"$1$2")


def linear_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Plain conversations as reply trees: every row answers the row before it.

    Rows are in the order of ``turn`` (NULL first), then of role and text, so ties and repeated rows keep a
    defined order; rows without a conversation id are left out. Returns ``tree``, ``node``, ``parent`` (NULL for the first), ``role``, ``text``, ``score`` (0).
    """
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    node = F.row_number().over(order).cast("bigint")
    return turns.select(F.col(conversation).alias("tree"), node.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """``tree``, ``path`` (rank from 1), ``node``, ``depth`` (from 0) of the ``best`` root-to-leaf ways of each tree.

    A way's score is the sum of its messages' ``score`` (NULL counts as 0); ties go to the smaller leaf. A
    message whose parent is missing is a root. A node id is unique in its tree; of repeated ones, all rows join.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("node").alias("parent")).distinct()
    start = nodes.join(known.withColumn("is_known", F.lit(True)), ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("is_known"), F.col("parent")).alias("up"), "score", F.lit(1).cast("bigint").alias("steps")
    )
    jumps = [saved(start, "replies")]
    while not jumps[-1].where(F.col("up").isNotNull()).isEmpty():
        near = jumps[-1]
        far = near.select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("score").alias("score2"), F.col("steps").alias("steps2"))
        jumps.append(
            saved(
                near.join(far, ["tree", "up"], "left").select(
                    "tree", "node", F.col("up2").alias("up"),
                    (F.col("score") + F.coalesce("score2", F.lit(0.0))).alias("score"),
                    (F.col("steps") + F.coalesce("steps2", F.lit(0))).alias("steps"),
                ),
                "replies",
            )
        )
    whole = jumps.pop()  # no jump leads anywhere any more: scores and steps now reach to the root
    answered = jumps[0].where(F.col("up").isNotNull()).select("tree", F.col("up").alias("node")).distinct() if jumps else None
    leaves = whole.join(answered, ["tree", "node"], "left_anti") if jumps else whole
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "node"))
    on_path = leaves.withColumn("path", rank).where(F.col("path") <= best).select("tree", "path", "node", (F.col("steps") - 1).alias("depth"))
    for i in reversed(range(len(jumps))):
        hop = jumps[i].where(F.col("up").isNotNull()).select("tree", "node", "up")
        above = on_path.join(hop, ["tree", "node"]).select("tree", "path", F.col("up").alias("node"), (F.col("depth") - 2**i).alias("depth"))
        on_path = saved(on_path.unionByName(above), "paths")  # each step reads the last one twice
    return on_path


def formatted(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` conversations of each reply tree, one row each.

    ``messages`` needs ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``. Returns ``tree``, ``path``,
    ``n_turns``, ``formatted`` and ``loss_spans``: start and length, in characters from 1, of every stretch of
    ``formatted`` to learn from, which are the assistant's texts. NULL texts and roles count as empty.
    """
    learn = F.coalesce(F.col("role"), F.lit("")) == ASSISTANT
    text = escaped(F.coalesce(F.col("text"), F.lit("")))
    role = F.url_encode(F.coalesce(F.col("role"), F.lit("")))
    turns = messages.select(
        "tree", "node", learn.alias("learn"),
        F.when(learn, F.concat(F.lit("<s>"), text, F.lit("</s>")))
        .otherwise(F.concat(F.lit("[INST]"), role, F.lit("\n"), text, F.lit("[/INST]"))).alias("turn"),
    )
    size = F.length("turn").cast("bigint")
    before = F.sum(size).over(Window.partitionBy("tree", "path").orderBy("depth")) - size
    placed = paths(messages, best).join(turns, ["tree", "node"]).select("tree", "path", "depth", "turn", "learn", before.alias("at"), size.alias("size"))
    rows = F.array_sort(F.collect_list(F.struct("depth", "at", "size", "learn", "turn")))
    return placed.groupBy("tree", "path").agg(rows.alias("rows")).select(
        "tree", "path",
        F.size("rows").cast("bigint").alias("n_turns"),
        F.array_join("rows.turn", "").alias("formatted"),
        F.transform(
            F.filter("rows", lambda r: r["learn"]), lambda r: F.struct((r["at"] + 4).alias("start"), (r["size"] - 7).alias("length"))
        ).alias("loss_spans"),
    )


def read_back(conversation: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as an array."""
    blocks = F.regexp_extract_all(conversation, F.lit(r"(?s)(<s>.*?</s>|\[INST\].*?\[/INST\])"), F.lit(1))
    return F.transform(
        blocks,
        lambda b: F.when(
            F.startswith(b, F.lit("<s>")),
            F.struct(F.lit(ASSISTANT).alias("role"), unescaped(b.substr(F.lit(4), F.length(b) - 7)).alias("text")),
        ).otherwise(
            F.struct(
                F.url_decode(F.substring_index(b.substr(F.lit(7), F.length(b)), "\n", 1)).alias("role"),
                unescaped(F.regexp_extract(b, r"(?s)^[^\n]*\n(.*)\[/INST\]$", 1)).alias("text"),
            )
        ),
    )
