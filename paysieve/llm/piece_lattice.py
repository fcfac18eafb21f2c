"""Viterbi word segmentation in Spark SQL: explode substrings, join the vocabulary, group by word and fold."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.frames import let, apply_arrow_udf
from paysieve.llm.piece_vocabulary import Piece, PieceVocabulary
from paysieve.operators.relational import with_column_evaluated_once

# The SQL fold is quadratic in word length, so the rare longer words use an equivalent Python UDF.
_FOLDED_CHARS = 128
_CHARS_PER_TASK = 300_000


def segment_words(words_df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add the piece ``ids`` to a materialised DataFrame of distinct, non-empty ``word`` strings."""
    spark = words_df.sparkSession
    length = F.length("word")
    short_df = words_df.filter(length <= _FOLDED_CHARS)
    num_partitions = (
        short_df.agg(F.sum(length)).first()[0] or 0
    ) // _CHARS_PER_TASK + spark.sparkContext.defaultParallelism
    max_size = F.least(length - F.col("start"), F.lit(vocabulary.longest))
    substrings_df = (
        short_df.repartition(num_partitions, "word")
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1)))
        .withColumn("size", F.explode(F.sequence(F.lit(1), max_size)))
        .withColumn("piece", F.substring("word", F.col("start") + 1, F.col("size")))
    )
    # The model bounds the size of the broadcast table. Out-of-vocabulary characters are kept as edges with a null id.
    joined_df = substrings_df.join(
        F.broadcast(spark.createDataFrame(vocabulary.table)), "piece", "left"
    )
    edge = F.struct(
        (F.col("start") + F.col("size")).alias("end"),
        "start",
        F.when(F.col("seam") > 0, F.col("start") + F.col("seam")).alias("seam"),
        "id",
        F.coalesce("score", F.lit(vocabulary.fallback_score).cast("float")).alias(
            "score"
        ),
        *(
            F.coalesce(name, F.array(F.lit(-math.inf).cast("float"))).alias(name)
            for name in Piece._fields[-2:]
        ),
    )
    by_word = with_column_evaluated_once(
        joined_df.filter("id IS NOT NULL OR size = 1"), "edge", edge
    ).groupBy(*words_df.columns)
    lattices_df = by_word.agg(F.collect_list("edge").alias("edges"))
    ids = let(
        F.sort_array("edges"), lambda edges: _best_path(edges, vocabulary.first_byte_id)
    )
    segmented_df = lattices_df.select(*words_df.columns, ids.alias("ids"))

    long_word_ids = apply_arrow_udf(
        lambda batch: _segment_long(batch, vocabulary), "array<int>", "word"
    )
    return segmented_df.union(
        words_df.filter(length > _FOLDED_CHARS).withColumn("ids", long_word_ids)
    )


def _best_path(edges: Column, first_byte_id: int) -> Column:
    """Run Viterbi over edges sorted by end position, then backtrack to get the token ids of the best path.

    For each position reached, the state holds the best path's score (``scores``) and final edge index (``last``). It
    also tracks competing merges (``rivals``), which cross the end of such a path and would be applied before its last
    piece is complete. An edge pre-empted by a competing merge is rejected. Spark copies the state at every step, so
    it holds only numbers.
    """

    def relax_edge(state: Column, edge_index: Column) -> Column:
        scores = state["scores"]
        last_edges = state["last"]
        competitors = state["rivals"]
        edge = edges[edge_index]
        start = edge["start"]
        end = edge["end"]
        score = scores[edge["start"]] + edge["score"]

        def preempts_edge(merge_index: Column) -> Column:
            merge = edges[merge_index]
            return (merge["seam"] == start) & (
                merge["score"] >= edge["left_spine"][merge["end"] - start - 1]
            )

        is_competitor = (
            F.get(
                edges[last_edges[edge["seam"]]]["right_spine"], edge["seam"] - start - 1
            )
            < edge["score"]
        )
        new_competitors = F.array_append(competitors, edge_index)
        new_best = [
            F.array_append(F.slice(values, 1, end), new)
            for values, new in ((scores, score), (last_edges, edge_index))
        ]
        is_rejected = (F.get(scores, end) > score) | F.exists(
            competitors, preempts_edge
        )
        competitor_state = F.when(
            is_rejected, _build_state(scores, last_edges, new_competitors)
        ).otherwise(_build_state(*new_best, new_competitors))
        # A merged piece can only be formed if it is a competing merge at its own merge boundary.
        is_noop = edge["seam"].isNotNull() | is_rejected
        return (
            F.when(is_competitor, competitor_state)
            .when(is_noop, state)
            .otherwise(_build_state(*new_best, competitors))
        )

    def get_token_ids(edge_index: Column) -> Column:
        edge = edges[edge_index]
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring("word", edge["end"], 1)), F.lit(".."), 0
        )
        fallback_ids = F.transform(
            hex_bytes, lambda byte: F.conv(byte, 16, 10).cast("int") + first_byte_id
        )
        return F.when(edge["id"].isNull(), fallback_ids).otherwise(F.array(edge["id"]))

    def backtrack(state: Column) -> Column:
        def extend_path(path: Column, edge_index: Column) -> Column:
            is_predecessor = edges[edge_index]["end"] == edges[path[0]]["start"]
            return F.when(is_predecessor, F.array_prepend(path, edge_index)).otherwise(
                path
            )

        back_pointers = F.reverse(F.slice(state["last"], 2, F.size(edges)))
        return F.flatten(
            F.transform(
                F.aggregate(back_pointers, F.slice(state["last"], -1, 1), extend_path),
                get_token_ids,
            )
        )

    initial_state = _build_state(
        F.array(F.lit(0.0)), F.array(F.lit(0)), F.array().cast("array<int>")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(edges) - 1), initial_state, relax_edge, backtrack
    )


def _build_state(scores: Column, last_edges: Column, competitors: Column) -> Column:
    return F.struct(
        scores.alias("scores"), last_edges.alias("last"), competitors.alias("rivals")
    )


def _segment_long(words: pa.Array, vocabulary: PieceVocabulary) -> pa.Array:
    """Segment long words in linear time, using the recurrence of :func:`_best_path` with back pointers."""
    pieces = {row["piece"]: Piece(**row) for row in vocabulary.table.to_pylist()}
    max_piece_length = vocabulary.longest
    fallback_score = vocabulary.fallback_score

    def is_valid_transition(left: Piece, right: Piece) -> bool:
        return not any(
            merge.seam == suffix_length
            and merge.score > left_threshold
            and merge.score >= right_threshold
            for suffix_length, left_threshold in enumerate(left.right_spine, 1)
            if left_threshold < math.inf
            for prefix_length, right_threshold in enumerate(right.left_spine, 1)
            if (
                merge := pieces.get(
                    left.piece[-suffix_length:] + right.piece[:prefix_length]
                )
            )
        )

    def segment(word: str) -> list[int]:
        paths = [(0.0, 0, None)]
        for end in range(1, len(word) + 1):
            edges = {
                start: pieces.get(word[start:end])
                for start in range(max(end - max_piece_length, 0), end)
            }
            edges[end - 1] = edges[end - 1] or Piece(
                word[end - 1], None, fallback_score
            )
            valid_edges = (
                (pos, edge)
                for pos, edge in edges.items()
                if edge and (pos == 0 or is_valid_transition(paths[pos][2], edge))
            )
            paths.append(
                max(
                    (paths[start][0] + edge.score, start, edge)
                    for start, edge in valid_edges
                )
            )
        reversed_ids, end = [], len(word)
        while end:
            _, end, edge = paths[end]
            fallback_ids = (
                vocabulary.first_byte_id + byte
                for byte in reversed(edge.piece.encode())
            )
            reversed_ids.extend(fallback_ids if edge.id is None else [edge.id])
        return reversed_ids[::-1]

    return pa.array(map(segment, words.to_pylist()), pa.list_(pa.int32()))
