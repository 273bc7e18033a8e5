"""Byte-pair encoding as a transducer with bounded lookahead, and its decoder.

How far to the right of a token must one read to be sure of it? Merges run in
the order of their rank, so a symbol can only be lost to a merge of lower rank
with its right neighbour, which in turn can only be lost to one of still lower
rank. Following these chains over the merge list bounds the lookahead. Encoding
then needs a window only: tokens that end at least the lookahead before the
window's end are final and emitted, and the window moves on behind them.

Windows of all distinct pieces of a batch are merged side by side with numpy.
The decoder maps ids to bytes and bytes to text in steps, holding back at most
an unfinished character.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tubejoin.llm.batches import pieces, texts

OTHER, LETTER, NUMBER, SPACE = range(4)
NO_MERGE = np.int64(1) << 40
PIECE_BYTES = 1_000_000


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@functools.cache
def _classes() -> np.ndarray:
    """Class of each code point, as split patterns see it."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return kinds


class Bpe:
    """An encoder and decoder for one tokenizer file with byte-level BPE."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.ending = spec["model"]["end_of_word_suffix"] or ""
        self.words = spec["normalizer"] is not None  # word vocabularies: normalised text, white space dropped
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        characters = _byte_characters()
        self.first = np.array([vocab[c] for c in characters])
        self.last = np.array([vocab[c + self.ending] for c in characters])

        byte_of = {c: b for b, c in enumerate(characters)}
        spelled = [b""] * (max(*vocab.values(), *self.special.values()) + 1)
        for token, i in vocab.items():
            ends = bool(self.ending) and token.endswith(self.ending)
            plain = token[: -len(self.ending)] if ends else token
            if token not in self.special:
                spelled[i] = bytes(byte_of[c] for c in plain) + b" " * ends
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths

        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._rights = right
        self._hash_pairs(left << 20 | right)
        self.lookahead = self._sufficient_lookahead(left, right)

    def _sufficient_lookahead(self, left: np.ndarray, right: np.ndarray) -> int:
        """Bytes beyond a token's end that decide whether the token is final.

        reach[m] is how far beyond a pair's end one must read to know that the pair merges. lost[t]: how far
        beyond t's end, to know whether a merge seen so far takes t away to the right.
        """
        lengths, lost, formed = self.lengths.tolist(), {}, {}
        for a, b, t in zip(left.tolist(), right.tolist(), self.merged.tolist()):
            reach = max(formed.get(b, 0), lost.get(b, 0))
            formed[t] = max(formed.get(t, 0), reach)
            lost[a] = max(lost.get(a, 0), lengths[b] + reach)
        return max([1, *formed.values(), *lost.values()])

    def _hash_pairs(self, keys: np.ndarray) -> None:
        self.table, self.ranks = np.full(1 << 19, -1, np.int64), np.full(1 << 19, NO_MERGE, np.int64)
        rank = np.arange(len(keys))
        slot = self._slot(keys)
        while len(keys):
            free = self.table[slot] < 0
            taken, which = np.unique(slot[free], return_index=True)
            chosen = np.flatnonzero(free)[which]
            self.table[taken], self.ranks[taken] = keys[chosen], rank[chosen]
            rest = np.ones(len(keys), bool)
            rest[chosen] = False
            keys, rank, slot = keys[rest], rank[rest], slot[rest] + 1 & (1 << 19) - 1

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(45)).astype(np.int64)

    def _rank(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found = self.table[slot]
        rank = np.where(found == keys, self.ranks[slot], NO_MERGE)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slot[open_] = slot[open_] + 1 & (1 << 19) - 1
            found = self.table[slot[open_]]
            same = found == keys[open_]
            rank[open_[same]] = self.ranks[slot[open_[same]]]
            open_ = open_[~same & (found >= 0)]
        return rank

    def _merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until nothing merges; `piece` (ascending) says which symbols belong together. Returns both, shortened."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            together = piece[1:] == piece[:-1]
            rank = np.full(len(symbols), NO_MERGE)
            rank[:-1][together] = self._rank((symbols[:-1] << 20 | symbols[1:])[together])
            starts = np.flatnonzero(np.concatenate(([True], ~together)))
            lowest = np.minimum.reduceat(rank, starts)
            counts = np.diff(np.append(starts, len(symbols)))
            live = np.repeat(lowest < NO_MERGE, counts)
            done.append((symbols[~live], piece[~live]))
            hit = live & (rank == np.repeat(lowest, counts))
            if (hit[1:] & hit[:-1]).any():  # equal symbols in a row merge from the left, two by two
                at = np.arange(len(hit))
                run = at - np.maximum.accumulate(np.where(hit, -1, at))
                hit &= run % 2 == 1
            symbols = np.where(hit, self.merged[np.where(hit, rank, 0)], symbols)
            keep = live & ~np.concatenate(([False], hit[:-1]))
            symbols, piece = symbols[keep], piece[keep]
        if not done:
            return symbols, piece
        symbols, piece = (np.concatenate([d[i] for d in done]) for i in (0, 1))
        order = np.argsort(piece, kind="stable")
        return symbols[order], piece[order]

    def encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces (bytes in `data`, piece i from offsets[i] to offsets[i + 1]), and where each piece's begin."""
        window = self.lookahead + 2 * int(self.lengths.max())
        at, end = offsets[:-1].copy(), offsets[1:]
        todo = np.flatnonzero(at < end)
        tokens, owners = [], []
        while len(todo):
            stop = np.minimum(at[todo] + window, end[todo])
            size = stop - at[todo]
            piece = np.repeat(np.arange(len(todo)), size)
            where = np.arange(len(piece)) + np.repeat(at[todo] - (np.cumsum(size) - size), size)
            symbols = self.first[data[where]]
            final = np.flatnonzero(stop == end[todo])
            ends = np.cumsum(size)[final] - 1
            symbols[ends] = self.last[data[where[ends]]]
            symbols, piece = self._merge(symbols, piece)
            width = self.lengths[symbols] - (self._ends_word[symbols] if self.ending else 0)
            reached = np.cumsum(width)
            before = np.concatenate(([0], np.cumsum(size)))[piece]
            stable = (stop == end[todo])[piece] | (reached - before + self.lookahead <= size[piece])
            tokens.append(symbols[stable])
            owners.append(todo[piece[stable]])
            at[todo] += np.bincount(piece[stable], width[stable], minlength=len(todo)).astype(np.int64)
            todo = todo[at[todo] < end[todo]]
        if not tokens:
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        tokens, owners = np.concatenate(tokens), np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        return tokens[order], np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=len(end)))))

    @functools.cached_property
    def _ends_word(self) -> np.ndarray:
        """1 for tokens whose spelling has a space for the word's end, which no byte of the piece stands for."""
        ends = np.zeros(len(self.lengths), np.int64)
        ends[self.last] = 1
        for a, t in zip(self._rights, self.merged):
            ends[t] = ends[a]
        return ends

    def split(self, text: str, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the pieces of `text` begin, which are to be dropped, and the code points; `starts` marks where texts begin."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        fresh, special = starts.copy(), []
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                special.append((at, at + len(token)))
                fresh[[at, at + len(token)]] = True
                at = text.find(token, at + len(token))
        kind = _classes()[points]
        begins = np.concatenate(([True], kind[1:] != kind[:-1])) | fresh[:-1]
        follows = ~fresh[1:]  # the next character is of the same text
        if self.words:
            begins |= kind == NUMBER
        else:
            # White space before a word ends in a piece of its own; a plain space there opens the word's piece.
            last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & follows[:-1])
            begins[last] = True
            begins[last[points[last] == 32] + 1] = False
        quote = np.flatnonzero((points == 39) & begins & follows)
        after = lambda i, n: np.where(i + n < len(points), points[np.minimum(i + n, len(points) - 1)], 0)
        one, two = after(quote, 1), after(quote, 2)
        short = np.isin(one, [ord(c) for c in "stmd"])
        within = follows[np.minimum(quote + 1, len(points) - 1)]
        long = within & ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")]) | (one == ord("l")) & (two == ord("l")))
        begins[quote[short | long] + 1] = False
        then = np.concatenate((quote[short] + 2, quote[long & ~short] + 3))
        begins[then[then < len(points)]] = True
        for a, b in special:
            begins[a + 1 : b] = False
        begin = np.flatnonzero(begins)
        return begin, (kind[begin] == SPACE) if self.words else np.zeros(len(begin), bool), points

    def encode(self, strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin and the last ones end."""
        if self.words:
            strings = pa.array([_normalised(t, self.special) for t in strings.to_pylist()], pa.large_string())
        sizes = np.fromiter(map(len, strings.to_pylist()), np.int64, len(strings))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        text = "".join(strings.to_pylist())
        if not text:
            return np.zeros(0, np.int64), np.zeros(len(strings) + 1, np.int64)
        starts = np.zeros(len(text) + 1, bool)
        starts[bounds] = True
        begin, dropped, points = self.split(text, starts)
        width = np.concatenate(([0], np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), dtype=np.int64)))
        cuts = width[np.append(begin, len(text))]
        found = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(cuts), pa.py_buffer(text.encode())).dictionary_encode()
        codes, kinds = found.indices.to_numpy(), found.dictionary
        edges = np.frombuffer(kinds.buffers()[1], np.int64)[kinds.offset : kinds.offset + len(kinds) + 1]
        tokens, first = self.encode_pieces(np.frombuffer(kinds.buffers()[2], np.uint8), edges)
        count = np.diff(first)
        for token, i in self.special.items():
            at = kinds.index(pa.scalar(token, pa.large_string())).as_py()
            if at >= 0:
                tokens[first[at]], count[at] = i, 1
        n = np.where(dropped, 0, count[codes])
        total = np.concatenate(([0], np.cumsum(n)))
        ids = tokens[np.arange(total[-1]) + np.repeat(first[codes] - total[:-1], n)]
        return ids, total[np.searchsorted(begin, bounds)]

    def decode(self, ids: np.ndarray, step: int = 1 << 16) -> Iterator[str]:
        """The text of `ids`, in parts of at most `step` ids; bytes that are no text become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), step):
            part = ids[at : at + step]
            size = self.lengths[part]
            where = np.arange(size.sum()) + np.repeat(self.starts[part] - (np.cumsum(size) - size), size)
            yield machine.decode(self.spelling[where].tobytes())
        yield machine.decode(b"", final=True)


def _normalised(text: str, special: dict[str, int]) -> str:
    """NFC and lower case, letter by letter, with special tokens left alone."""
    for token in special:
        if token in text:
            return token.join(_normalised(t, {k: v for k, v in special.items() if k != token}) for t in text.split(token))
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@functools.lru_cache(2)
def tokenizer(definition: str) -> Bpe:
    """The encoder for a tokenizer file's contents, made once in each process."""
    return Bpe(definition)


def read_definition(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file, read once where the job starts; the folder is by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def round_trip(docs: DataFrame, definition: str, keep_ids: bool = False) -> DataFrame:
    """Encode each whole text of `docs` (doc_id, text) and decode it again: (doc_id, n_tokens, ids_sha256, decoded_sha256, same), and ids if `keep_ids`.

    Checksums are of the ids as little-endian 32-bit integers and of the decoded text in UTF-8. `same` tells
    whether it is the text that went in. Null texts are empty; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(definition)
        for piece in pieces(batches, most=PIECE_BYTES):
            strings = texts(piece)
            ids, offsets = bpe.encode(strings)
            small = ids.astype("<u4")
            encoded, decoded, same = [], [], []
            for i, text in enumerate(strings):
                own = small[offsets[i] : offsets[i + 1]]
                encoded.append(hashlib.sha256(own.data).hexdigest())
                back = hashlib.sha256()
                for part in bpe.decode(own):
                    back.update(part.encode())
                decoded.append(back.hexdigest())
                same.append(decoded[-1] == hashlib.sha256(text.as_buffer() or b"").hexdigest())
            found = {"doc_id": piece.column(0), "n_tokens": np.diff(offsets), "ids_sha256": encoded, "decoded_sha256": decoded, "same": same}
            if keep_ids:
                found["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(found)

    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, same boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, encoded with the 50k byte-level vocabulary and decoded again."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), read_definition("byte_bpe_50k.json"))
