"""Backtracking BPE encoder and decoder whose output matches the SentencePiece library.

A sequence of pieces is a text's BPE encoding if and only if every adjacent pair is compatible,
meaning that their concatenation encodes back to the same two pieces. The encoder therefore avoids
running merges over the whole text: it takes the longest piece compatible with the previous one and
backtracks at a dead end. Only one compatible sequence can end at any position, so a failed
position is never retried.

The library is used only to load and validate the model. Texts are processed independently, with
no shuffle.
"""

from __future__ import annotations

import math
import os
from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.kernels import add_kernel_columns, broadcast_with_classes
from starweave.llm.ragged import Ragged, lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
# A worker clears its encoding or compatibility cache when it reaches MAX_REMEMBERED entries.
# Segments longer than MAX_CACHED_BYTES are never cached.
MAX_REMEMBERED = 400_000
MAX_CACHED_BYTES = 64
# Words are deduplicated within each batch of this many bytes before lookup.
BATCH_BYTES = 2**21

_SPACE_MARK = "▁"
# Detects unsupported models: those that normalise, trim, lack byte fallback or are not BPE.
_PROBE_TEXT = "  The ﬁrst\tunbelievably  tokenisable Ａ 12345 \U0001f9ff <s>\n"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenise each text and add its piece ``ids``, without BOS or EOS ids.

    The model defaults to :data:`DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory. Null or empty
    texts produce no ids. Control strings such as ``<s>`` are treated as ordinary text. Texts are
    never truncated, all rows are preserved, and empty input gives empty output.
    """
    model = _broadcast_model(docs, model_path)

    def encode_batch(texts: pa.Array) -> list:
        return [model.value.encode(texts).to_lists()]

    return add_kernel_columns(
        docs, encode_batch, "ids array<int>", batch_size=BATCH_BYTES
    )


def decode(rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each ``ids`` array and add the text as the ``decoded`` column.

    Null arrays, null ids and control ids produce no text. Out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    model = _broadcast_model(rows, model_path)

    def decode_batch(id_lists: pa.Array) -> list:
        ids = Ragged(
            id_lists.flatten().to_numpy(),
            lengths_to_offsets(id_lists.value_lengths().to_numpy()),
        )
        return [model.value.decode(ids)]

    non_null_ids = F.array_compact(F.coalesce("ids", F.array()))
    return add_kernel_columns(rows, decode_batch, "decoded string", non_null_ids)


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through the Python worker."""
    model = _broadcast_model(docs, model_path)

    def round_trip_batch(texts: pa.Array) -> list:
        ids = model.value.encode(texts)
        return [ids.to_lists(), model.value.decode(ids)]

    return add_kernel_columns(
        docs, round_trip_batch, "ids array<int>, decoded string", batch_size=BATCH_BYTES
    )


class BacktrackingEncoder:
    """Splits a string into the same pieces as BPE merging with the given ``scores``."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._compatible: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. Each out-of-vocabulary character becomes its own piece."""
        matches = [[character] for character in text]
        for last_index, piece in self._automaton.iter(text):
            matches[last_index + 1 - len(piece)].append(piece)

        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces, position = [""], 0
        while position < len(text):
            for piece in reversed(matches[position]):
                end = position + len(piece)
                if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._follows(
                    pieces[-1], piece
                ):
                    pieces.append(piece)
                    position = end
                    break
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(pieces.pop())
        return pieces[1:]

    def _follows(self, left: str, right: str) -> bool:
        """Check that ``left + right`` encodes to the same pieces. ``left`` is empty at text start."""
        is_compatible = self._compatible.get((left, right))
        if is_compatible is None:
            if len(self._compatible) >= MAX_REMEMBERED:
                self._compatible.clear()
            is_compatible = self._merge(left + right) == (
                [left, right] if left else [right]
            )
            self._compatible[left, right] = is_compatible
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Run standard BPE: repeatedly merge the highest-scoring adjacent pair, leftmost on ties."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols


class PieceModel:
    """A BPE model with byte fallback and no normalisation other than adding a leading space.

    Other models raise ``ValueError``, as their encodings would not match SentencePiece's.
    """

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown_id = processor.unk_id()
        self._is_control = np.array([not surface for surface in surfaces])
        self._word_starts = {
            piece_id for piece, piece_id in self._ids.items() if piece[0] == " "
        }
        self._joinable = _joinable_bytes(list(self._ids))
        self._backtracker = BacktrackingEncoder(
            {p: processor.get_score(i) for p, i in self._ids.items()}
        )
        self._remembered: dict[bytes, bytes] = {}

        probe_ids = (
            len(self._byte_ids) == 256
            and self.encode(pa.array([_PROBE_TEXT])).values.tolist()
        )
        if probe_ids != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text to ids, first splitting it into segments at boundaries no piece spans."""
        text_bytes = Ragged.of_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        is_non_empty = text_bytes.lengths > 0
        data = np.insert(
            text_bytes.values, text_bytes.offsets[:-1][is_non_empty], ord(" ")
        )
        text_starts = lengths_to_offsets(text_bytes.lengths + is_non_empty)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Ragged(data, boundaries).to_binary().dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            self._remembered.get(segment) or self._packed_ids(segment)
            for segment in distinct_segments
        ]
        ids = Ragged.of_bytes(
            pa.array(packed, pa.large_binary()).take(segments.indices)
        )
        first_segments = np.searchsorted(boundaries, text_starts)
        return Ragged(ids.values.view(np.int32), ids.offsets[first_segments] // 4)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each sequence of ids to text."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        piece_ids = np.where(in_vocab, ids.values, self._unknown_id)
        surfaces = Ragged.of_bytes(self._surfaces.take(piece_ids))
        data = surfaces.values.tobytes()
        is_control = self._is_control[piece_ids]
        texts = []
        for start, end in pairwise(ids.offsets.tolist()):
            # Split at control ids so that bytes on either side never combine into one character.
            control_mask = is_control[start:end]
            boundaries = surfaces.offsets[
                [start, *(start + np.flatnonzero(control_mask)), end]
            ]
            text = "".join(_decode_utf8(data[lo:hi]) for lo, hi in pairwise(boundaries))
            has_leading_space = (
                text and piece_ids[start + control_mask.argmin()] in self._word_starts
            )
            texts.append(text[1:] if has_leading_space else text)
        return texts

    def _packed_ids(self, segment: bytes) -> bytes:
        ids = array("i")
        for piece in self._backtracker.split(segment.decode()):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        packed = ids.tobytes()
        if len(self._remembered) >= MAX_REMEMBERED:
            self._remembered.clear()
        if len(segment) <= MAX_CACHED_BYTES:
            self._remembered[segment] = packed
        return packed


def _joinable_bytes(pieces: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be adjacent within a character or piece."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        joinable[first, second] = True
    return joinable.ravel()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _broadcast_model(rows: DataFrame, path: str | None) -> Broadcast:
    model = PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return broadcast_with_classes(rows.sparkSession, model)
