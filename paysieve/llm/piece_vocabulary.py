"""A SentencePiece vocabulary as a table of pieces.

A unigram model encodes a word as the highest-scoring path through its lattice. A BPE model instead merges adjacent
symbols in score order. Its result is the unique path on which no two adjacent pieces would have been merged across
their boundary (Berglund and van der Merwe, 2023), so Viterbi finds it when such transitions are disallowed. The
``seam``, ``left_spine`` and ``right_spine`` fields of :class:`Piece` hold the merge history needed for that check.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from paysieve.llm import arrays

_SPACE_MARK = "▁"


class Piece(NamedTuple):
    """A vocabulary entry. ``seam`` is the character offset of its final merge boundary, or 0 if it has no merges.

    ``left_spine[n - 1]`` is the score of the merge that consumes its first n characters as a single symbol: ``inf`` if
    they never form one, and ``-inf`` for the whole piece. ``right_spine`` is the same for the last n characters.
    """

    piece: str
    id: int | None
    score: float
    seam: int = 0
    left_spine: tuple[float, ...] = (-math.inf,)
    right_spine: tuple[float, ...] = (-math.inf,)


_PIECE_SCHEMA = pa.schema(
    zip(
        Piece._fields,
        [
            pa.string(),
            pa.int32(),
            pa.float32(),
            pa.int32(),
            *[pa.list_(pa.float32())] * 2,
        ],
        strict=True,
    )
)


@dataclass
class PieceVocabulary:
    """``table`` has one row per :class:`Piece`; ``spellings`` maps token ids to bytes and ends with an empty entry."""

    table: pa.Table
    spellings: pa.Array
    first_byte_id: int

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        """Load a lossless model file: one that has byte fallback and only normalises text by adding a leading space."""
        model = SentencePieceProcessor(model_file=path)
        first_byte_id = model.piece_to_id("<0x00>")
        probe = " ﬁ  Ａ\t"
        if not model.is_byte(first_byte_id) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(f"{path} is not a lossless SentencePiece model")
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = [
            Piece(
                model.id_to_piece(token_id).replace(_SPACE_MARK, " "),
                token_id,
                model.get_score(token_id),
            )
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_token_checks)
        ]
        # The scores of a BPE model are negated merge ranks; those of a unigram model are log probabilities.
        if all(piece.score.is_integer() for piece in pieces):
            scores = {piece.piece: piece.score for piece in pieces}
            pieces = [
                merged for piece in pieces if (merged := _replay_merges(piece, scores))
            ]
        return cls.of(pieces, first_byte_id)

    @classmethod
    def of(cls, pieces: list[Piece], first_byte_id: int) -> "PieceVocabulary":
        bytes_by_id = {piece.id: piece.piece.encode() for piece in pieces}
        bytes_by_id |= {first_byte_id + value: bytes([value]) for value in range(256)}
        token_bytes = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)]
        )
        return cls(
            pa.Table.from_pylist([piece._asdict() for piece in pieces], _PIECE_SCHEMA),
            token_bytes,
            first_byte_id,
        )

    @property
    def longest(self) -> int:
        return max(map(len, self.table["piece"].to_pylist()))

    @property
    def fallback_score(self) -> float:
        """The score of a character encoded with byte fallback."""
        return float(self.table["score"].to_numpy().min()) - 10

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that can be split: the second byte starts a character and no piece contains the pair."""
        data, offsets = arrays.unpack_strings(self.table["piece"])
        inner_positions = np.flatnonzero(
            ~arrays.run_start_mask(arrays.offsets_to_segment_ids(offsets))
        )
        separable = np.ones((256, 256), bool)
        separable[data[inner_positions], data[inner_positions - 1]] = separable[
            0x80:0xC0
        ] = False
        return separable.ravel()

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Add the leading space and split at boundaries no piece can span. Return the words and per-text offsets."""
        data, offsets = arrays.unpack_strings(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return arrays.pack_strings(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def spell(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes and strip the leading space."""
        ids = token_ids.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        data, offsets = arrays.unpack_strings(
            self.spellings.take(np.minimum(ids, len(self.spellings) - 1))
        )
        texts = arrays.pack_strings(
            data,
            offsets[
                arrays.lengths_to_offsets(
                    token_ids.value_lengths().fill_null(0).to_numpy()
                )
            ],
        )
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
        return pc.if_else(token_ids.is_null(), None, texts)


def _replay_merges(piece: Piece, scores: dict[str, float]) -> Piece | None:
    """Replay the BPE merges that build a piece. Return it with its merge history, or None if it is unreachable."""
    symbols = list(piece.piece)
    merge_boundary = 0
    previous_score = math.inf
    prefix_scores, suffix_scores = (
        [math.inf] * (len(symbols) - 1) + [-math.inf] for _ in range(2)
    )
    while len(symbols) > 1:
        pair_scores = [
            scores.get(first + second, -math.inf) for first, second in pairwise(symbols)
        ]
        score = max(pair_scores)
        if score == -math.inf:
            return None
        if score > previous_score:
            raise ValueError(
                f"the piece {piece.piece!r} ranks above a piece that it is merged from"
            )
        index = pair_scores.index(score)
        previous_score = score
        if index == 0:
            merge_boundary = len(symbols[0])
            prefix_scores[merge_boundary - 1] = score
        if index == len(symbols) - 2:
            suffix_scores[len(symbols[-1]) - 1] = score
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return piece._replace(
        seam=merge_boundary,
        left_spine=tuple(prefix_scores),
        right_spine=tuple(suffix_scores),
    )
