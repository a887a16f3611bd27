"""Exact encoding with a merge-type SentencePiece model, and decoding.

Merging always joins the best pair of neighbours, and whether two neighbours ever join depends on
nothing but these two. So a row of pieces is the model's encoding exactly when every adjacent pair,
merged anew from its characters, falls into the same two pieces. The encoder goes from left to
right: an Aho-Corasick automaton finds the longest piece at every position, the first piece that is
compatible with the one before is taken, and where none is, the encoder steps back and marks the
position as failed, so that no position is tried twice and the work grows with the length of the text.

No piece of the model joins letters with other characters, has a space inside or holds a line feed, so
texts are cut there and frequent words are encoded once per worker. The new words of a slice of texts
take these steps together, in arrays with one entry per word.
"""

from __future__ import annotations

import codecs
import math
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import map_texts, tokenizer_file
from riverbed.session import ship_code
from riverbed.tables import load

PIECE_VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
# Words kept per worker, and the longest word that is kept.
CACHED_WORDS, CACHED_CHARS = 400_000, 48
# Words that take their steps together, and the entries of the table of compatible pairs (a power of two).
WORDS_AT_ONCE, PAIR_ENTRIES = 1 << 14, 1 << 21
# Stands between words; above all characters.
_GAP = 0x110000
UNKNOWN_TEXT = " ⁇ "

# Bytes that form no character become one replacement character each.
codecs.register_error("riverbed-each-byte", lambda error: ("�", error.start + 1))


class PieceEncoder(dict):
    """Maps a word to the 32-bit ids of its pieces, as bytes."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.ids = {model.id_to_piece(i): i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.table = pa.array([self._surface(model, i) for i in range(size)], pa.large_binary())
        self.spaced = np.isin(np.arange(size), [i for piece, i in self.ids.items() if piece.startswith(SPACE)])
        self.longest_piece = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # The next shorter piece that begins in the same way.
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in self.ids), "") for p in self.ids}
        letters = re.escape("".join(sorted({c for p in self.ids for c in p if c.isalpha()})))
        parts = re.compile(f"{SPACE}*[{letters}]+|{SPACE}*[^{letters}{SPACE}\n]+|{SPACE}+|\n")
        self.words = parts.findall if all(parts.fullmatch(p) for p in self.ids) else lambda text: [text]
        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.steps = lru_cache(None)(self._steps)
        self._fill_arrays(size)

    def _fill_arrays(self, size: int) -> None:
        """The pieces as arrays by id, and all their beginnings as a tree of (node, character) edges."""
        self.by_id = [""] * (size + 1)
        self.length, self.shorter_id = np.zeros(size, np.int64), np.full(size + 1, -1)
        nodes = {"": 0}
        for piece, i in self.ids.items():
            self.by_id[i], self.length[i] = piece, len(piece)
            self.shorter_id[i] = self.ids.get(self.shorter[piece], -1)
            for k in range(1, len(piece) + 1):
                nodes.setdefault(piece[:k], len(nodes))
        edges = np.array([nodes[start[:-1]] << 21 | ord(start[-1]) for start in nodes if start])
        order = np.argsort(edges)
        self.edges, self.edge_node = edges[order], order + 1
        self.node_piece = np.array([self.ids.get(start, -1) for start in nodes])
        # Each entry is a pair's number, doubled, plus 1 if the pair is compatible; a later pair may replace it.
        self.pairs = np.full(PAIR_ENTRIES, -1)

    @staticmethod
    def _surface(model, i: int) -> bytes:
        if model.is_control(i):
            return b""
        if model.is_unknown(i):
            return UNKNOWN_TEXT.encode()
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()

    def merge(self, text: str, steps: list | None = None) -> list[str]:
        """Merge the characters of a short text, best pair first and leftmost among equals.

        ``steps`` takes the first part, the last part and the score of the next merge, before each merge and at the end.
        """
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if steps is not None:
                steps.append((parts[0], parts[-1], -min(pairs)[0] if pairs else -math.inf))
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _steps(self, piece: str) -> list[tuple[str, str, float]]:
        steps: list = []
        self.merge(piece, steps)
        return steps

    def _compatible(self, before: str, piece: str) -> bool:
        """Whether merging ``before + piece`` gives these two.

        Until a merge joins them, both merge as they do alone, the better next merge first and the left one among equals.
        """
        right = self.steps(piece)
        if not before:
            return right[-1][0] == piece
        left = self.steps(before)
        if left[-1][0] != before or right[-1][0] != piece:
            return False
        i = j = 0
        while True:
            (_, end, left_next), (start, _, right_next) = left[i], right[j]
            across = self.score.get(end + start)
            if across is not None and across > left_next and across >= right_next:
                return False
            if left_next == right_next == -math.inf:
                return True
            if left_next >= right_next:
                i += 1
            else:
                j += 1

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text``; a character that the model does not know stands alone."""
        n = len(text)
        # One run of the automaton finds the longest pieces, each after the other. Most positions are
        # among them; where an incompatible pair leads elsewhere, the longest match is looked up.
        longest = {end + 1 - len(piece): piece for end, piece in self.automaton.iter_long(text)}
        ids, shorter, compatible = self.ids, self.shorter, self.compatible
        failed = bytearray(n + 1)
        path: list[str] = []
        at, before = 0, ""
        piece = longest.get(0, "")
        while at < n:
            while piece and (failed[at + len(piece)] or not compatible(before, piece)):
                piece = shorter[piece]
            if piece or text[at] not in ids:
                before = piece
                path.append(piece or text[at])
                at += len(piece) or 1
                piece = longest.get(at) or self._longest_at(text, at)
            else:
                failed[at] = 1
                last = path.pop()
                at -= len(last)
                piece = shorter[last]
                before = path[-1] if path and path[-1] in ids else ""
        return path

    def _longest_at(self, text: str, at: int) -> str:
        size = self.automaton.longest_prefix(text[at : at + self.longest_piece])
        while size and text[at : at + size] not in self.ids:
            size -= 1
        return text[at : at + size]

    def _longest_everywhere(self, chars: np.ndarray) -> np.ndarray:
        """The id of the longest piece that begins at each position, or -1."""
        found = np.full(len(chars), -1)
        at, node, depth = np.flatnonzero(chars != _GAP), 0, 0
        while len(at):
            edge = node << 21 | chars[at + depth]
            place = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            there = self.edges[place] == edge
            at, node, depth = at[there], self.edge_node[place[there]], depth + 1
            piece = self.node_piece[node]
            found[at[piece >= 0]] = piece[piece >= 0]
        return found

    def _all_compatible(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        pair = before * len(self.by_id) + piece
        entry = pair * 0x9E3779B1 >> 11 & PAIR_ENTRIES - 1
        held = self.pairs[entry]
        new = np.flatnonzero(held >> 1 != pair)
        if len(new):
            new_pairs, first, which = np.unique(pair[new], return_index=True, return_inverse=True)
            known = [self.compatible(self.by_id[b], self.by_id[p]) for b, p in zip(before[new[first]].tolist(), piece[new[first]].tolist())]
            held[new] = (new_pairs * 2 + known)[which]
            self.pairs[entry[new]] = held[new]
        return (held & 1).astype(bool)

    def _learn(self, words: list[str]) -> None:
        """Encode different words together by the steps of :meth:`pieces`, leaving out those with unknown characters."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        chars = np.full(ends[-1] + 1, _GAP)
        inside = np.ones(len(chars), bool)
        inside[ends] = False
        chars[inside] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        longest = self._longest_everywhere(chars)
        unknown = np.add.reduceat(inside & (longest < 0), ends - sizes) > 0

        none = len(self.by_id) - 1
        path, earlier = np.full(len(chars), -1), np.full(len(chars), -1)
        failed = np.zeros(len(chars), bool)
        at = (ends - sizes)[~unknown]
        last, piece = np.full(len(at), -1), longest[at]
        while len(at):
            ahead = at + self.length[piece]
            fits = piece >= 0
            fits[fits] = ~failed[ahead[fits]]
            before = np.where(last >= 0, path[last], none)
            fits[fits] = self._all_compatible(before[fits], piece[fits])
            path[at[fits]], earlier[at[fits]] = piece[fits], last[fits]
            # Where no piece is left, step back to the one before and try its next shorter one.
            back = piece < 0
            failed[at[back]] = True
            left = last[back]
            piece = self.shorter_id[np.where(back, before, piece)]
            path[left] = -1
            last = np.where(fits, at, last)
            last[back] = earlier[left]
            at = np.where(fits, ahead, at)
            at[back] = left
            piece = np.where(fits, longest[at], piece)
            open_words = inside[at]
            at, last, piece = at[open_words], last[open_words], piece[open_words]

        taken = path >= 0
        found = path[taken].astype("<i4").tobytes()
        stops = 4 * np.cumsum(taken)[ends]
        starts = np.concatenate(([0], stops[:-1]))
        self.update((w, found[a:b]) for w, a, b, skip in zip(words, starts.tolist(), stops.tolist(), unknown.tolist()) if not skip)

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode()])
        found = array("i", ids).tobytes()
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        split = [self.words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        words = set().union(*split)
        new = words.difference(self)
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = words
        short = [word for word in new if len(word) <= CACHED_CHARS][:CACHED_WORDS]
        for k in range(0, len(short), WORDS_AT_ONCE):
            self._learn(short[k : k + WORDS_AT_ONCE])
        return [np.frombuffer(b"".join(map(self.__getitem__, found)), "<i4") for found in split]

    def decode(self, ids) -> str:
        return self.decode_lists(pa.array([ids], pa.list_(pa.int32())))[0]

    def decode_lists(self, lists: pa.ListArray) -> list[str]:
        """The text of each list of ids, without the space that encoding puts in front."""
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ids = lists.flatten()
        places = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        surfaces = self.table.take(ids)
        _, offsets, data = surfaces.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(ids) + 1, 8 * surfaces.offset)[places]
        starts = bounds[:-1].copy()
        filled = sizes > 0
        starts[filled] += self.spaced[ids.to_numpy()[places[:-1][filled]]]
        text = memoryview(data or b"")
        return [codecs.decode(text[a:b], "utf-8", "riverbed-each-byte") for a, b in zip(starts.tolist(), bounds[1:].tolist())]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """Piece ids of every whole text: ``id_col`` and ``ids``, one row per input row.

    Null and empty texts have no ids. No begin or end ids are added, and strings that look like
    special pieces are ordinary text. Repeated rows stay; other columns are ignored.
    """
    path = model or tokenizer_file(PIECE_VOCABULARY)

    def run(batch: pa.RecordBatch) -> dict:
        encoder = piece_encoder(path)
        rows = encoder.encode(batch.column("text").to_pylist())
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
        return {"id": batch.column("id"), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(rows, "text", "id long, ids array<int>", run).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, id_col: str = "doc_id", model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; a null or empty list gives an empty text."""
    path = model or tokenizer_file(PIECE_VOCABULARY)
    ship_code(encoded.sparkSession)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = piece_encoder(path).decode_lists(part.column("ids"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` long, ids array<int>, decoded string")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into pieces, decode the ids, and return both results as digests."""
    decoded = decode(encode(load(spark, data_dir, "documents")))
    digests = [F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")]
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)
