"""SentencePiece encoding and decoding with a table of each prefix's last token.

In merge-type (BPE) vocabularies every prefix of a text has exactly one last
token: the piece that ends there and stays apart from the token before it
when both are merged as one text. An automaton lists the pieces that end at
each character; a test of the two neighbours picks the one that holds. The
ids then follow from the end of the text backwards. This takes time in
proportion to the text's length, with no queue of merges.

Pieces never hold a space after another character, so a text falls into
stretches (spaces, then a word) that encode alike wherever they occur. Each
worker remembers the stretches it has met, within a fixed number of bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

MARK = "▁"
#: Bytes of stretches in each half of what a worker remembers, about what one takes beside its text, and the longest that is kept.
REMEMBERED = 24 << 20
ENTRY = 200
LONGEST = 40
#: Tested pairs of tokens that a worker remembers.
PAIRS = 400_000


class PieceCodec:
    """Encodes and decodes texts with the vocabulary of a BPE model file."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = [""] * model.vocab_size()
        for i in plain:
            self.pieces[i] = model.id_to_piece(i)
        # When each piece comes into being: merges of high scores come first, single characters are there from the start.
        self.made = {self.pieces[i]: -model.get_score(i) if len(self.pieces[i]) > 1 else -np.inf for i in plain}
        self.bytes = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        self.byte_of = {i: int(p[3:5], 16) for p, i in self.bytes.items()}
        # What each id shows alone; bytes beyond ASCII are only parts of a character.
        self.shown = [chr(self.byte_of[i]) if i in self.byte_of else p.replace(MARK, " ") for i, p in enumerate(self.pieces)]
        self.parts = {i for i, b in self.byte_of.items() if b > 127}
        self.sizes = [len(p) for p in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(self.pieces[i], i)
        self.automaton.make_automaton()
        self.halves: dict[str, tuple[str, str]] = {}
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.room = REMEMBERED
        inner = any(re.search(f"[^{MARK}]{MARK}", p) for p in self.made)
        lines = any("\n" in p for p in self.made)
        self.stretch = re.compile("(?s).+" if inner else f"{MARK}*[^{MARK}]+|{MARK}+" if lines
                                  else f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two pieces that are merged last to make this one, by plain merging: first made first, then leftmost."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                _, i = min((self.made.get(parts[i] + parts[i + 1], np.inf), i) for i in range(len(parts) - 1))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[piece] = parts[0], parts[1]
        return self.halves[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens side by side are what their joined text encodes to.

        They are unless something merges over the border. What meets there at any time are a part at the end of the left
        token and one at the start of the right, found by taking back the later merge of both, again and again.
        """
        left_until = right_until = np.inf
        while True:
            joined = self.made.get(left + right)
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            if len(left) == len(right) == 1:
                return True
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self._halves(left)[1]
            else:
                right_until, right = self.made[right], self._halves(right)[0]

    def encode_stretch(self, text: str) -> array:
        """Ids of a text without regard to stretches; spaces must already be marks."""
        last = array("i", [-1]) * (len(text) + 1)  # the last token up to each character; -1: no piece holds it
        sizes, apart, pieces, count = self.sizes, self.apart, self.pieces, len(self.pieces)
        for end, token in self.automaton.iter(text):
            if last[end + 1] < 0:
                before = last[end + 1 - sizes[token]]
                if before >= 0:
                    pair = before * count + token
                    fits = apart.get(pair)
                    if fits is None:
                        if len(apart) >= PAIRS:
                            apart.clear()
                        fits = apart[pair] = self._stay_apart(pieces[before], pieces[token])
                    if not fits:
                        continue
                last[end + 1] = token
        ids, at = array("i"), len(text)
        while at:
            token = last[at]
            if token < 0:
                ids.extend([self.bytes[f"<0x{b:02X}>"] for b in reversed(text[at - 1].encode())])
                at -= 1
            else:
                ids.append(token)
                at -= sizes[token]
        ids.reverse()
        return ids

    def decode(self, ids) -> str:
        """The text of ids, before the space that encoding puts in front is taken off."""
        if self.parts.isdisjoint(ids):
            return "".join([self.shown[i] for i in ids])
        raw = b"".join([bytes([self.byte_of[i]]) if i in self.byte_of else self.shown[i].encode() for i in ids])
        return raw.decode(errors="replace")

    def _encoded(self, stretch: str) -> bytes:
        """Packed ids of a stretch that isn't among the latest ones; those met again outlast the others."""
        ids = self.older.get(stretch)
        if ids is None:
            ids = self.encode_stretch(stretch).tobytes()
        if len(stretch) <= LONGEST:
            self.room -= ENTRY + len(stretch)
            if self.room < 0:
                self.known, self.older, self.room = {}, self.known, REMEMBERED
            self.known[stretch] = ids
        return ids

    def round_trip(self, text: str) -> tuple[bytes, str]:
        """Ids as packed 32-bit numbers, and the text decoded from them."""
        if not text:
            return b"", ""
        ids = b"".join([self.known.get(s) or self._encoded(s) for s in self.stretch.findall(MARK + text.replace(" ", MARK))])
        return ids, self.decode(memoryview(ids).cast("i"))[1:]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text, ...), without begin or end ids.

    ``model_path`` is read on every executor. Null and empty texts have no ids and decode to an empty text.
    Equal rows are encoded each; an empty table gives an empty result.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_path)
        for batch in batches:
            # Slices keep what is in memory at once small next to the batch.
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                done = [codec.round_trip(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0] + [len(ids) // 4 for ids, _ in done]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join([ids for ids, _ in done]), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), ids),
                     pa.array([text for _, text in done], pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, decoded string")
