"""Encoding of texts into SentencePiece pieces, and decoding.

Every text has many segmentations; the best one has the highest sum of piece
scores. A forward Viterbi pass gives the best score of each prefix. That is
an exact heuristic for an A* search that starts at the end of the text, which
therefore finds the N best segmentations in order without exploring others.

Pieces never cross the start of a word, so a text's N best segmentations are
combinations of those of its words, and each task remembers the words it has
seen. Models of any type are read. The scores of a BPE model are merge
ranks; they are turned into log-probabilities by Zipf's law, so such a model
gives its most probable pieces, not those of its merge order.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 250_000
#: Words whose ``nbest`` segmentations are remembered.
CACHED_CHOICES = 20_000
CHUNK_CHARS = 1 << 20


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content; by default the model in the folder TOKENIZER_DIR."""
    if path is None:
        path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


class Segmenter:
    """N-best segmentation with the pieces of one model."""

    def __init__(self, model: bytes, nbest: int = 1):
        self.nbest = nbest
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        plain = [i for i in range(size) if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
            or self.model.is_unused(i))]
        scores = [self.model.get_score(i) for i in plain]
        if all(s == int(s) for s in scores):
            harmonic = math.log(len(plain)) + 0.5772
            scores = [-math.log((1 + rank) * harmonic) for rank in _ranks(scores)]
        # Beginnings of pieces are kept too (as False), to end a search early.
        self.arcs: dict[str, tuple | bool] = {}
        self.text = [b""] * size
        for i, score in zip(plain, scores):
            piece = self.model.id_to_piece(i)
            self.text[i] = piece.replace(SPACE, " ").encode()
            for end in range(1, len(piece)):
                self.arcs.setdefault(piece[:end], False)
            self.arcs[piece] = (score, (i,))
        self.bytes = {}
        for i in filter(self.model.is_byte, range(size)):
            value = int(self.model.id_to_piece(i)[1:-1], 16)
            self.bytes[value], self.text[i] = i, bytes([value])
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.words = _safe_cuts([p for p, arc in self.arcs.items() if arc])
        self.recent: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}
        self.choices: dict[str, list] = {}

    def _fallback(self, char: str) -> tuple:
        """A character without a piece of its own: its bytes, or the unknown piece."""
        codes = char.encode()
        if len(self.bytes) < 256:
            return self.unknown, (self.model.unk_id(),)
        return self.unknown * len(codes), tuple(self.bytes[c] for c in codes)

    def _lattice(self, word: str) -> tuple[list[float], list[list]]:
        """Forward pass: the best score of every prefix, and the pieces
        ``(start, score, ids)`` that end at every position."""
        size, arc_at = len(word), self.arcs.get
        best = [0.0] + [-math.inf] * size
        incoming: list[list] = [[] for _ in best]
        for start in range(size):
            base = best[start]
            if not arc_at(word[start]):
                score, ids = self._fallback(word[start])
                incoming[start + 1].append((start, score, ids))
                best[start + 1] = max(best[start + 1], base + score)
            for end in range(start + 1, size + 1):
                arc = arc_at(word[start:end])
                if arc:
                    score, ids = arc
                    incoming[end].append((start, score, ids))
                    if base + score > best[end]:
                        best[end] = base + score
                elif arc is None:
                    break
        return best, incoming

    def segmentations(self, word: str, count: int) -> tuple[list[tuple[float, tuple]], float]:
        """The ``count`` best pairs of score and piece ids, best first, and the
        score of the next one (minus infinity if there is none)."""
        best, incoming = self._lattice(word)
        # States are (minus the best total through here, position, tie-breaker,
        # score from here to the end, linked pieces from here to the end).
        # No position matters more often than there are results to find, which
        # keeps texts of one repeated character, full of ties, cheap.
        found: list[tuple[float, tuple]] = []
        queue, order, push = [(-best[-1], len(word), 0, 0.0, None)], 0, heapq.heappush
        visits = [0] * len(best)
        while queue and len(found) < count:
            _, at, _, after, path = heapq.heappop(queue)
            if at:
                visits[at] += 1
                if visits[at] <= count + 1:
                    for start, score, ids in incoming[at]:
                        order += 1
                        score += after
                        push(queue, (-best[start] - score, start, order, score, (ids, path)))
                continue
            pieces: list[int] = []
            while path:
                pieces += path[0]
                path = path[1]
            found.append((after, tuple(pieces)))
        return found, -queue[0][0] if queue else -math.inf

    def _best(self, word: str) -> tuple[float, tuple, float]:
        """The best score and its piece ids, and the score of the next one, from a
        forward pass that keeps the two best scores of every prefix."""
        size, arc_at = len(word), self.arcs.get
        best, second = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1)
        last: list[tuple] = [()] * (size + 1)
        for start in range(size):
            base, other = best[start], second[start]
            for end in range(start + 1, size + 1):
                arc = arc_at(word[start:end])
                if not arc:
                    if end > start + 1:
                        if arc is None:
                            break
                        continue
                    arc = self._fallback(word[start])
                score = base + arc[0]
                if score > best[end]:
                    second[end] = max(best[end], other + arc[0])
                    best[end], last[end] = score, (start, arc)
                elif score > second[end]:
                    second[end] = score
        if best[-1] - second[-1] < 1e-9:  # which one comes first is for the search to say
            ((total, ids),), after = self.segmentations(word, 1)
            return total, ids, after
        total, parts, at = 0.0, [], size
        while at:
            at, (score, ids) = last[at]
            total += score
            parts.append(ids)
        return total, tuple(chain.from_iterable(reversed(parts))), second[-1]

    def _word(self, word: str) -> tuple[bytes, float, float]:
        """The best pieces as 32-bit ids, their score, and what the second best loses."""
        known = self.older.get(word)
        if known is None:
            score, ids, second = self._best(word)
            known = array("i", ids).tobytes(), score, score - second
        if len(word) <= 64:
            if len(self.recent) >= CACHED_WORDS:
                self.older, self.recent = self.recent, {}
            self.recent[word] = known
        return known

    def _choices(self, word: str) -> list[tuple[float, tuple]]:
        """The ``nbest`` best pairs of score and piece ids of a word, best first."""
        known = self.choices.get(word)
        if known is None:
            known = self.segmentations(word, self.nbest)[0]
            if len(word) <= 64:
                if len(self.choices) >= CACHED_CHOICES:
                    self.choices = {}
                self.choices[word] = known
        return known

    def encode(self, normalized: str) -> tuple[bytes, list[float], list[dict[int, tuple]]]:
        """The best segmentation as 32-bit ids, the ``nbest`` best scores, and for
        each of these the words that differ from the best, by index."""
        words = self.words.findall(normalized)
        recent = self.recent.get
        parts = [recent(w) or self._word(w) for w in words]
        pieces, total = b"".join([p[0] for p in parts]), math.fsum([p[1] for p in parts])
        # Only the words that lose least by their second choice can differ.
        flexible = heapq.nsmallest(self.nbest - 1, range(len(parts)), key=[
            p[2] for p in parts].__getitem__)
        choices: list[tuple[float, int, dict]] = [(0.0, 0, {})]
        for i in flexible:
            options = self._choices(words[i])
            # The n-th choice with a word's k-th option has n * k no worse ones, itself included.
            more = [(loss + options[0][0] - score, changes | {i: ids} if k else changes)
                    for n, (loss, _, changes) in enumerate(choices, 1)
                    for k, (score, ids) in enumerate(options[:self.nbest // n])]
            choices = heapq.nsmallest(self.nbest, [(loss, n, c) for n, (loss, c) in enumerate(more)])
        return pieces, [total - c[0] for c in choices], [c[2] for c in choices]

    def alternatives(self, text: str) -> list[tuple[float, list[int]]]:
        """The ``nbest`` best segmentations of a whole text, written out."""
        normalized = self.model.normalize(text)
        _, scores, changes = self.encode(normalized)
        best = [self.segmentations(w, 1)[0][0][1] for w in self.words.findall(normalized)]
        return [(score, [i for k, ids in enumerate(best) for i in change.get(k, ids)])
                for score, change in zip(scores, changes)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space that encoding puts first is taken off."""
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") and self._adds_space() else text

    def _adds_space(self) -> bool:
        return self.model.normalize("a").startswith(SPACE)


def _safe_cuts(pieces: list[str]) -> re.Pattern:
    """A pattern whose matches split a text where no piece can lie across the
    cut: before each run of spaces and, if the model allows, between letters
    and marks."""
    other = r"\d_²³¹"
    for pattern in (rf"{SPACE}*(?:[^\W{other}]+|(?:[^\w{SPACE}\n]|[{other}])+)|{SPACE}+|\n",
                    rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"):
        words = re.compile(pattern)
        if all(words.match(piece)[0] == piece for piece in pieces):
            return words
    return re.compile(r"(?s).+")


def _ranks(scores: list[float]) -> list[int]:
    """Place of each score when sorted from the highest."""
    ranks = [0] * len(scores)
    for rank, i in enumerate(sorted(range(len(scores)), key=lambda i: -scores[i])):
        ranks[i] = rank
    return ranks


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
           nbest: int = 2, check: bool = False) -> DataFrame:
    """``<id>, pieces, scores``: the piece ids of each whole text's best
    segmentation and the scores of its ``nbest`` best, in order (fewer if it has
    fewer). With ``check`` a column ``round_trip`` tells whether decoding the
    pieces gives the text back.

    Null and empty texts have no pieces and the score 0. Repeated rows are encoded
    alike; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model, nbest)
        for batch in batches:
            texts, row = pc.fill_null(batch.column(1), ""), 0
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            while row < len(batch):
                before = ends[row - 1] if row else 0
                stop = max(row + 1, int(np.searchsorted(ends, before + CHUNK_CHARS)))
                part = texts.slice(row, stop - row).to_pylist()
                coded = [segmenter.encode(t) for t in segmenter.model.normalize(part)]
                columns = [batch.column(0).slice(row, len(part)),
                           _lists([len(c[0]) // 4 for c in coded],
                                  np.frombuffer(b"".join(c[0] for c in coded), np.int32)),
                           pa.array([c[1] for c in coded], pa.list_(pa.float64()))]
                if check:
                    columns.append(pa.array([segmenter.decode(array("i", c[0]).tolist()) == t
                                             for c, t in zip(coded, part)]))
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                row = stop

    schema = StructType([docs.schema[id_col], StructField("pieces", ArrayType(IntegerType())),
                         StructField("scores", ArrayType(DoubleType()))])
    if check:
        schema.add("round_trip", BooleanType())
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _lists(sizes: list[int], values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                    pa.array(values))


def decode(coded: DataFrame, model: bytes, id_col: str = "doc_id",
           pieces_col: str = "pieces") -> DataFrame:
    """``<id>, text`` of each row's pieces; null pieces give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model)
        for batch in batches:
            texts = [None if ids is None else segmenter.decode(ids)
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             [id_col, "text"])

    return coded.select(id_col, pieces_col).mapInArrow(
        run, StructType([coded.schema[id_col], StructField("text", StringType())]))
