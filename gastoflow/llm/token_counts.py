"""Token counts of whole texts from a compiled finite-state transducer.

The merge rules of a word-based byte-pair vocabulary are compiled into a
deterministic transducer.  A state knows, for every start position from which
a token could still grow, the token that ends there; a transition reads one
byte and carries the change in the number of tokens emitted so far.  States
and transitions are compiled when a text first needs them.

A text longer than ``CHUNK`` characters is cut into chunks that are counted in
parallel, even where the cut falls inside a word without end.  What a chunk has
to know of the text before it is only where the first token boundary inside the
chunk lies.  Its state map gives, for every such entry, the possible exits and
the tokens in between.  Maps of neighbouring chunks compose associatively: paths
that meet at the same boundary are joined if the tokens on its two sides stay
apart.  Exactly one path leads through a whole text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from gastoflow.llm.batches import append_columns, texts
from gastoflow.llm.bpe import vocabulary

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Places where a new word begins, whatever stands further away.
BORDER = regex.compile(r"(?=[\s\p{N}])|(?<=[\s\p{N}])|(?<=\p{L})(?=[^\s\p{L}\p{N}])|(?<=[^\s\p{L}\p{N}]{2})(?=\p{L})")
#: Characters searched for such a place before a word is cut.
REACH = 1000
#: Characters left before a cut inside a word, more than the longest of the short endings ('re).
ENDING = 8
#: Control characters that str.split() takes for white space but the words do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Characters of a text counted in one piece.
CHUNK = 1_000_000
#: Neighbouring state maps composed in one task.
COMPOSED = 64
#: Capital letters that Python's tables do not lower yet.
LATE_CAPITALS = {0xA7CB: 0x0264, 0xA7DC: 0x019B}
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 100
COMPILED_STATES = 150_000
#: Bytes read between two looks at the number of compiled states.
STRETCH = 50_000


class Path(NamedTuple):
    """One way through a chunk, from its first token boundary to that of the next chunk.

    ``entry`` and ``exit`` are the bytes between a chunk's start and its first
    boundary, ``first`` and ``last`` the tokens next to the two boundaries (None
    where a word begins or ends there).
    """

    entry: int
    first: int | None
    exit: int
    last: int | None
    tokens: int


class CountTransducer:
    """Counts the tokens of words; a word is a string of one character per byte."""

    def __init__(self, path: str):
        self.vocabulary = tables = vocabulary(path)
        # The tree of all tokens: node -> {byte: node}, and the tokens that end at a node.
        self.children: list[dict[str, int]] = [{}]
        self.inner: list[int | None] = [None]
        self.final: list[int | None] = [None]
        self.longest = 0
        for token in tables.ids.values():
            node = 0
            for byte in tables.text[token]:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.inner.append(None)
                    self.final.append(None)
                node = self.children[node][byte]
            self.longest = max(self.longest, len(tables.text[token]))
            (self.final if tables.ends_word[token] else self.inner)[node] = token
        self._restart()

    def _restart(self) -> None:
        self.states = [((0, None, 0),)]
        self.number = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.ends: list[dict[str, int]] = [{}]

    def _compile(self, state: int, byte: str) -> tuple[int, int]:
        """The transition from ``state`` on ``byte``: the next state and the change in tokens."""
        grown = [(node, before, count) for at, before, count in self.states[state]
                 if (node := self.children[at].get(byte)) is not None]
        token, change = next((token, count + 1) for node, before, count in grown
                             if (token := self.inner[node]) is not None
                             and (before is None or self.vocabulary.compatible(before, token)))
        after = (*((node, before, count - change) for node, before, count in grown if self.children[node]),
                 (0, token, 0))
        self.moves[state][byte] = move = self._number(after), change
        return move

    def _number(self, state: tuple) -> int:
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.ends.append({})
        return self.number[state]

    def _finish(self, state: int, byte: str) -> int:
        """The change in tokens when ``byte`` ends the word."""
        self.ends[state][byte] = change = next(
            count + 1 for at, before, count in self.states[state]
            if (node := self.children[at].get(byte)) is not None and (token := self.final[node]) is not None
            and (before is None or self.vocabulary.compatible(before, token)))
        return change

    def count(self, word: str) -> int:
        """Tokens of one word, in one pass over its bytes."""
        if len(word) > STRETCH:
            return self.paths(word)[0].tokens
        if len(self.states) > COMPILED_STATES:
            self._restart()
        state, total, moves = 0, 0, self.moves
        for byte in word[:-1]:
            state, change = moves[state].get(byte) or self._compile(state, byte)
            total += change
        return total + (self.ends[state].get(word[-1]) or self._finish(state, word[-1]))

    def _run(self, state: tuple, part: str) -> tuple[tuple, int]:
        """The state after ``part`` of a word, and the change in tokens."""
        total = 0
        for at in range(0, len(part), STRETCH):
            if len(self.states) > COMPILED_STATES:
                self._restart()
            number, moves = self._number(state), self.moves
            for byte in part[at:at + STRETCH]:
                number, change = moves[number].get(byte) or self._compile(number, byte)
                total += change
            state = self.states[number]
        return state, total

    def paths(self, part: str, inside: bool = False, ahead: str = "") -> list[Path]:
        """The state map of a part of a word.

        ``inside`` says that the word began before it.  ``ahead`` is what follows
        in the same word, at least as long as a token, or empty if it ends here.
        """
        fits, children = self.vocabulary.compatible, self.children
        stop = len(part) - (not ahead)
        found, known = [], {}
        for entry in range(self.longest if inside else 1):
            # open tokens: node, token before it, tokens up to there, first token of all
            growing, at = [(0, None, 0, None)], entry
            while at < stop and (at < 2 * self.longest or len({first for *_, first in growing}) > 1):
                grown = [(node, *rest) for start, *rest in growing if (node := children[start].get(part[at])) is not None]
                token, count, first = next(
                    (token, count + 1, token if first is None else first) for node, before, count, first in grown
                    if (token := self.inner[node]) is not None and (before is None or fits(before, token)))
                growing = [*(g for g in grown if children[g[0]]), (0, token, count, first)]
                at += 1
            if at < stop:  # from here on, entries that led to the same state go on alike
                count, first = growing[-1][2:]
                state = tuple((node, before, n - count) for node, before, n, _ in growing)
                if (at, state) not in known:
                    known[at, state] = self._run(state, part[at:stop])
                state, change = known[at, state]
                growing = [(node, before, n + count + change, first) for node, before, n in state]
            for node, before, count, first in growing:
                if ahead and not node:
                    found.append(Path(entry, first if inside else None, 0, before, count))
                    continue
                for exit_, byte in enumerate(ahead or part[-1], 1):
                    node = children[node].get(byte)
                    if node is None:
                        break
                    token = (self.inner if ahead else self.final)[node]
                    if token is not None and (before is None or fits(before, token)):
                        first_ = (token if first is None else first) if inside else None
                        found.append(Path(entry, first_, exit_, token, count + 1) if ahead
                                     else Path(entry, first_, 0, None, count + 1))
        return found

    def compose(self, left: list[Path], right: list[Path]) -> list[Path]:
        """The state map of two neighbours."""
        entries: dict[int, list[Path]] = {}
        for b in right:
            entries.setdefault(b.entry, []).append(b)
        return [Path(a.entry, a.first, b.exit, b.last, a.tokens + b.tokens)
                for a in left for b in entries.get(a.exit, ())
                if a.last is None or b.first is None or self.vocabulary.compatible(a.last, b.first)]


class TokenCounter:
    """Counts the tokens of texts: normalises, cuts words and runs the transducer."""

    def __init__(self, path: str):
        self.machine = CountTransducer(path)
        self.words = regex.compile(WORDS).findall
        special = regex.compile("|".join(map(regex.escape, self.machine.vocabulary.special)))
        self.without_special = partial(special.sub, " 0 ")  # one token, like every special one
        self.remembered: dict[str, int] = {}

    def _run(self, run: str) -> int:
        """Tokens of text without white space."""
        total = 0
        for word in (run,) if run.isalpha() else self.words(run):
            total += self.machine.count(as_bytes(word))
        if len(run) <= REMEMBERED_LENGTH:
            if len(self.remembered) >= REMEMBERED_WORDS:
                self.remembered.clear()
            self.remembered[run] = total
        return total

    def prepare(self, text: str) -> str:
        """The text as words are cut from it: composed and in lower case."""
        text = self.without_special(text)
        if not text.isascii():
            # every sigma has one lower-case form here, wherever it stands in a word
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").translate(LATE_CAPITALS)
        return text.lower()

    def count_prepared(self, text: str) -> int:
        known, run = self.remembered.get, self._run
        runs = regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()
        return sum([known(x) or run(x) for x in runs])

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special token written in it counts one."""
        return self.count_prepared(self.prepare(text))

    def state_map(self, chunk: str, inside: bool, ahead: str) -> list[Path]:
        """The state map of a chunk of prepared text (see ``chunks``)."""
        paths, ahead = self.machine.paths, as_bytes(ahead)
        words = self.words(chunk) if inside or ahead else []
        if len(words) == 1 and inside and ahead:
            return paths(as_bytes(chunk), True, ahead)
        head = words.pop(0) if inside else ""
        tail = words.pop() if ahead else ""
        between = self.count_prepared(chunk[len(head):len(chunk) - len(tail)])
        maps = [[Path(0, None, 0, None, between)]]
        if head:
            maps.insert(0, paths(as_bytes(head), True))
        if tail:
            maps.append(paths(as_bytes(tail), False, ahead))
        return reduce(self.machine.compose, maps)


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per file and Python process."""
    return TokenCounter(path)


def as_bytes(text: str) -> str:
    """One character for each byte of the text."""
    return text.encode().decode("latin-1")


def chunks(text: str, size: int) -> Iterator[tuple[str, bool, str]]:
    """Cut prepared text into chunks of about ``size`` characters.

    Yields the chunk, whether it begins inside a word, and, if it ends inside
    one, the next characters.  Words are cut only where none begins for ``REACH``
    characters.
    """
    start, inside = 0, False
    while len(text) - start > size + REACH:
        at = start + size
        border = BORDER.search(text, at, at + REACH)
        cut = border.start() if border else at + ENDING
        yield text[start:cut], inside, "" if border else text[cut:cut + REACH // 2]
        start, inside = cut, not border
    yield text[start:], inside, ""


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the bytes and tokens of every whole text.

    Returns one row per input row, repeated ones too: the id, ``n_bytes`` and
    ``n_tokens``.  Null is the empty text, which has no tokens.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    size = F.length("text")

    def start():
        count = counter(tokenizer).count
        return lambda batch: [[count(t) for t in texts(batch, "text")]]

    short = append_columns(rows.where(size <= CHUNK), StructType().add("n_tokens", LongType()), start).drop("text")

    keys = rows.where(size > CHUNK).withColumn("row", F.monotonically_increasing_id())
    kept = [id_col, "n_bytes", "row"]
    pieces = StructType([keys.schema[c] for c in kept]).add("chunk", "integer").add("part", "string") \
        .add("inside", "boolean").add("ahead", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare = counter(tokenizer).prepare
        for row in (b.slice(at, 1) for b in batches for at in range(b.num_rows)):
            for number, piece in enumerate(chunks(prepare(texts(row, "text")[0]), CHUNK)):
                yield pa.RecordBatch.from_arrays(
                    [*map(row.column, kept), pa.array([number], "i4"), *(pa.array([value]) for value in piece)], pieces.names)

    def start_maps():
        state_map = counter(tokenizer).state_map
        return lambda batch: [[[p._asdict() for p in state_map(*piece)] for piece in
                               zip(*(batch.column(c).to_pylist() for c in ("part", "inside", "ahead")))]]

    def start_compose():
        machine = counter(tokenizer).machine
        return lambda batch: [[[p._asdict() for p in reduce(machine.compose, ([Path(**p) for p in m["map"]] for m in maps))]
                               for maps in batch.column("maps").to_pylist()]]

    path = StructType().add("entry", "integer").add("first", "integer").add("exit", "integer").add("last", "integer") \
        .add("tokens", "long")
    state_map = StructType().add("map", ArrayType(path))
    maps = append_columns(keys.mapInArrow(cut, pieces).repartition("row", "chunk"), state_map, start_maps)
    for group in (F.floor(F.col("chunk") / COMPOSED).cast("int"), F.lit(0)):
        neighbours = maps.groupBy(*kept, group.alias("group")).agg(F.sort_array(F.collect_list(F.struct("chunk", "map"))).alias("maps"))
        maps = append_columns(neighbours, state_map, start_compose).withColumnRenamed("group", "chunk")
    long = maps.withColumn("n_tokens", F.col("map")[0]["tokens"])
    return short.unionByName(long.select(short.columns))
