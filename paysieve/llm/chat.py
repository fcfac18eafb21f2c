"""Format conversations for training and build loss masks from token offsets.

Each conversation is rendered in full and tokenized once. A binary search over the token offsets then locates the
tokens of each turn included in the loss. Template markers are special tokens, so no token crosses a turn boundary.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from paysieve.llm import arrays
from paysieve.llm.frames import apply_arrow_udf, stored, with_fields
from paysieve.operators.ordered import with_row_number
from paysieve.operators.relational import join_lookup

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"
_TURN = re.compile(f"{OPEN}(.*?){SAY}(.*?){CLOSE}\n", re.DOTALL)
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"


class ChatTemplate:
    r"""Renders each turn as ``<turn>role<say>text</turn>`` plus a newline, for a byte-level ``tokenizers`` file.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
    marker or special token, as in ``<\/turn>``. This prevents user input from ending a turn or injecting control tokens.
    """

    def __init__(
        self, tokenizer_path: str, learned_roles: tuple[str, ...] = ("assistant",)
    ) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.add_special_tokens([OPEN, SAY, CLOSE])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        probe = f"{SAY}Ab \n é{CLOSE}"
        if (
            tokenizer.decode(tokenizer.encode(probe).ids, skip_special_tokens=False)
            != probe
        ):
            raise ValueError(f"{tokenizer_path} is not a lossless tokenizer")
        special_tokens = [
            token.content
            for token in tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        self._to_escape = re.compile("|".join([r"\\", *first_char_patterns]))
        self._tokenizer_json = tokenizer.to_str()
        self.learned_roles = learned_roles

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._tokenizer_json)

    def render(
        self, turns: Iterable[tuple[str | None, str | None]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns and return the text with the sorted character spans included in the loss."""
        parts, spans, position = [], [], 0
        for role, text in turns:
            escaped_role, body = (
                self._to_escape.sub(r"\g<0>\\", value or "") for value in (role, text)
            )
            header = f"{OPEN}{escaped_role}{SAY}"
            if role in self.learned_roles:
                spans.append(
                    (position + len(header), position + len(header) + len(body))
                )
            parts.append(f"{header}{body}{CLOSE}\n")
            position += len(parts[-1])
        return "".join(parts), spans

    def encode(
        self, text: str, spans: list[tuple[int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of a rendered text and a mask of the tokens that overlap a span."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets).reshape(-1, 2).T.copy()
        mask = np.zeros(len(starts), bool)
        for start, end in spans:
            mask[
                np.searchsorted(ends, start, "right") : np.searchsorted(
                    starts, end, "left"
                )
            ] = True
        return np.array(encoding.ids, np.int32), mask

    @staticmethod
    def turns_of(text: str) -> list[tuple[str, str]]:
        """Parse the text produced by :meth:`render` back into (role, text) turns."""
        return [
            (_ESCAPE.sub(r"\1", role), _ESCAPE.sub(r"\1", body))
            for role, body in _TURN.findall(text)
        ]

    def learned_text(self, token_ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode and unescape the tokens selected by the loss mask."""
        return _ESCAPE.sub(
            r"\1",
            self.tokenizer.decode(token_ids[mask].tolist(), skip_special_tokens=False),
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 1024
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to (conv_id, part, n_parts, formatted, token_ids, loss_mask) rows.

    Each conversation produces one row unless it exceeds ``turns_per_part`` turns. Longer conversations are split into
    parts that are distributed across the cluster; concatenating the parts in order gives exactly the unsplit result.

    Rows are ordered by turn, then role and text, with nulls first. Duplicates are preserved. A null role or text is
    treated as empty, and rows with a null ``conv_id`` form a single conversation. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    part_counts = turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    long_convs = stored(part_counts.where("n_parts > 1"), "long-conversations")
    parts = turns.withColumns(
        {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    )
    if not long_convs.isEmpty():
        # Break ties between duplicate rows with a unique ID, so no ranking partition can grow without bound.
        long_turns = join_lookup(turns, long_convs, ["conv_id"], "inner").withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        ranked = with_row_number(
            stored(long_turns, "long-turns"),
            ["conv_id"],
            ["turn", "role", "text", "row_no"],
            "rank",
        )
        long_parts = ranked.withColumn(
            "part", F.floor((F.col("rank") - 1) / turns_per_part)
        ).select(*parts.columns)
        parts = join_lookup(parts, long_convs, ["conv_id"], "left_anti").union(
            long_parts
        )

    def format_batch(conversations: pa.Array) -> pa.StructArray:
        rendered = [
            template.render((row["role"], row["text"]) for row in rows)
            for rows in conversations.to_pylist()
        ]
        encoded = [template.encode(text, spans) for text, spans in rendered]
        return arrays.to_struct_array(
            formatted=pa.array([text for text, _ in rendered], pa.string()),
            token_ids=pa.array([ids for ids, _ in encoded], pa.list_(pa.int32())),
            loss_mask=pa.array([mask for _, mask in encoded], pa.list_(pa.bool_())),
        )

    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    formatted = apply_arrow_udf(
        format_batch,
        "formatted string, token_ids array<int>, loss_mask array<boolean>",
        "turns",
    )
    return with_fields(
        parts.groupBy("conv_id", "part", "n_parts").agg(sorted_turns), formatted
    ).drop("turns")


def audit_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute per-conversation digests of the turns and the loss text in :func:`format_conversations` output.

    ``turns_sha256`` hashes each turn as role, newline, text, newline. Single-part conversations are hashed before
    the shuffle. Multi-part conversations are hashed incrementally, streaming one part at a time in order.
    """
    digest_type = to_arrow_type(StructType.fromDDL(_DIGEST_SCHEMA))

    def hash_parts(parts: Iterable[pa.StructScalar]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = np.zeros(4, np.int64)
        for part in parts:
            text = part["formatted"].as_py()
            token_ids = np.asarray(part["token_ids"].values)
            turns = template.turns_of(text)
            loss_text = template.learned_text(
                token_ids, np.asarray(part["loss_mask"].values)
            )
            turns_hash.update(
                "".join(f"{role}\n{body}\n" for role, body in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            counts += len(turns), len(loss_text), len(text), len(token_ids)
        n_turns, loss_chars, formatted_chars, n_tokens = counts.tolist()
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            n_tokens,
        )

    def hash_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [hash_parts([content] if content.is_valid else []) for content in contents],
            digest_type,
        )

    def as_tuple(struct: pa.StructScalar) -> tuple:
        return tuple(struct.as_py().values())

    def finalise_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        results = (
            (
                conv_id,
                (
                    as_tuple(next(group)["digests"])
                    if has_digests
                    else hash_parts(row["content"] for row in group)
                ),
            )
            for (conv_id, has_digests), group in groupby(
                rows, lambda row: (row["conv_id"], row["digests"].is_valid)
            )
        )
        for chunk in batched(results, 4096):
            ids, digests = zip(*chunk, strict=True)
            yield pa.record_batch(
                {"conv_id": pa.array(ids), "digests": pa.array(digests, digest_type)}
            )

    content = F.struct("formatted", "token_ids", "loss_mask")
    is_single_part = F.col("n_parts") == 1
    partially_hashed = formatted.select(
        "conv_id",
        "part",
        F.when(
            is_single_part,
            apply_arrow_udf(
                hash_batch, _DIGEST_SCHEMA, F.when(is_single_part, content)
            ),
        ).alias("digests"),
        F.when(~is_single_part, content).alias("content"),
    )
    schema = f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, digests struct<{_DIGEST_SCHEMA}>"
    sorted_parts = partially_hashed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(finalise_digests, schema).select(
        "conv_id", "digests.*"
    )
