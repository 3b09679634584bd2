"""Repair the structure of dialogues with a survivor-coalescence Viterbi search.

A well-formed dialogue is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  The search reads a dialogue's turns in order and
keeps the cheapest edits for each of four states.  These survivors are the leaves
of a tree of backpointers: an edit that no survivor refers to any more is freed,
and as soon as all survivors share an ancestor, the edits up to it are final and
leave the search.  Memory holds only the part on which the survivors still
disagree, whatever the length of the dialogue.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; a truncated turn that stays costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn of a role, by the state before it and the role's initial.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER,
        (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The role that a new or changed turn must take in each state.
WANTED = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}
LEGAL_PAIRS = frozenset({"su", "ua", "au"})

_INK = re.compile(r"[^\x20\x09-\x0D]")
_BATCH_TURNS = 10_000


class _Edit:
    """A node of the backpointer tree; its children count the references."""

    __slots__ = ("parent", "children", "letter", "turn", "role", "text")

    def __init__(self, parent, letter=None, turn=None, role=None, text=None):
        self.parent, self.children = parent, []
        self.letter, self.turn, self.role, self.text = letter, turn, role, text


class _Survivor:
    """Cheapest edits that reach a state.

    Edit sequences of equal cost are ordered by their letters.  ``group`` and
    ``tail`` hold that order without walking back through the tree: a smaller group
    is a smaller sequence, and within a group the tails decide.
    """

    __slots__ = ("cost", "group", "tail", "node", "edit")

    def __init__(self, cost, group, tail, node, edit=None):
        self.cost, self.group, self.tail, self.node, self.edit = cost, group, tail, node, edit

    def order(self):
        return self.cost, self.group, self.tail

    def then(self, cost, letter, turn, role, text):
        return _Survivor(self.cost + cost, self.group, self.tail + letter, self.node,
                         (letter, turn, role, text))

    def settle(self):
        """Hang the last edit into the tree."""
        if self.edit is not None:
            node = _Edit(self.node, *self.edit)
            self.node.children.append(node)
            self.node, self.edit = node, None
        return self


def _with_inserts(found: dict[int, _Survivor]) -> dict[int, _Survivor]:
    """Settle the survivors, cheapest first, and reach more states by inserted turns."""
    done: dict[int, _Survivor] = {}
    while len(done) < len(found):
        state = min((s for s in found if s not in done), key=lambda s: found[s].order())
        best = done[state] = found[state].settle()
        role = WANTED[state]
        longer = best.then(INSERT, "I", None, role, "")
        after = NEXT[state, role[0]]
        if after not in found or longer.order() < found[after].order():
            found[after] = longer
    # A complete dialogue can go on as any beginning can, once a late system turn is
    # deleted: beginnings that cost more than that cannot win any more.
    complete = done[ASSISTANT].cost
    for state, more in ((START, DELETE), (SYSTEM, 0)):
        if state in done and done[state].cost > complete + more:
            del done[state]
    _regroup(done.values())
    return done


def _regroup(survivors: Iterable[_Survivor]) -> None:
    """Shorten the tails to what is still undecided between survivors."""
    ordered = sorted(survivors, key=lambda s: (s.group, s.tail))
    groups: list[list[_Survivor]] = []
    for s in ordered:
        if groups and groups[-1][0].group == s.group and (
                not groups[-1][0].tail or s.tail[:1] == groups[-1][0].tail[:1]):
            groups[-1].append(s)
        else:
            groups.append([s])
    for number, members in enumerate(groups):
        shared = 0
        shortest = min(len(m.tail) for m in members)
        while shared < shortest and len({m.tail[shared] for m in members}) == 1:
            shared += 1
        for m in members:
            m.group, m.tail = number, m.tail[shared:]


class Repair:
    """The search over one dialogue: :meth:`add` its turns, then :meth:`finish`.

    Both yield the edits that have become final, as ``letter, turn, role, text``
    with the letters K (keep), R (change the role), D (delete) and I (insert).
    Deleted turns keep their own role and text.  Of equally cheap repairs, the one
    whose letters come first in ASCII order wins.
    """

    def __init__(self):
        self.root = _Edit(None)
        self.cost = 0
        self.survivors = _with_inserts({START: _Survivor(0, 0, "", self.root)})

    def _final(self) -> Iterator[tuple]:
        held = {id(s.node) for s in self.survivors.values()}
        while len(self.root.children) == 1 and id(self.root) not in held:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root.letter, self.root.turn, self.root.role, self.root.text

    def _free(self, old: Iterable[_Edit]) -> None:
        held = {id(s.node) for s in self.survivors.values()}
        for node in old:
            while node.parent is not None and not node.children and id(node) not in held:
                parent = node.parent
                if node in parent.children:
                    parent.children.remove(node)
                node = parent

    def add(self, turn, role: str, text: str, must_go: bool, truncated: bool) -> Iterator[tuple]:
        found: dict[int, _Survivor] = {}

        def offer(state, survivor):
            if state not in found or survivor.order() < found[state].order():
                found[state] = survivor

        extra = TRUNCATED if truncated else 0
        for state, s in self.survivors.items():
            offer(state, s.then(DELETE, "D", turn, role, text))
            if not must_go:
                after = NEXT.get((state, role[:1]))
                if after is not None:
                    offer(after, s.then(KEEP + extra, "K", turn, role, text))
                wanted = WANTED[state]
                offer(NEXT[state, wanted[0]], s.then(REROLE + extra, "R", turn, wanted, text))
        old = [s.node for s in self.survivors.values()]
        self.survivors = _with_inserts(found)
        self._free([leaf for node in old for leaf in (*node.children, node)])
        yield from self._final()

    def finish(self) -> Iterator[tuple]:
        ends = [self.survivors[s] for s in (START, ASSISTANT) if s in self.survivors]
        best = min(ends, key=_Survivor.order)
        self.cost = best.cost
        path = []
        node = best.node
        while node is not self.root:
            path.append((node.letter, node.turn, node.role, node.text))
            node = node.parent
        yield from reversed(path)


def _dialogues(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id`` and an iterator over the turns of each dialogue, read as they come."""
    def rows():
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH_TURNS):
                part = batch.slice(at, _BATCH_TURNS)
                yield from zip(*(part.column(c).to_pylist()
                                 for c in ("conv_id", "turn", "role", "text", "again")))
    stream = rows()
    row = next(stream, None)
    while row is not None:
        key = row[0]

        def turns():
            nonlocal row
            while row is not None and row[0] == key:
                yield row[1:]
                row = next(stream, None)
        yield key, turns()


class _Faults:
    """Faults of a dialogue's turns, counted while the search reads them."""

    def __init__(self):
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.last = self.before = None
        self.distinct = 0

    def of(self, turn, role, text, again) -> tuple[bool, bool]:
        """(must be deleted, is cut off)"""
        if turn is not None:
            self.distinct += turn != self.last
            self.first = turn if self.first is None else self.first
            self.last = turn
        if self.before is not None:
            self.illegal += self.before + role[:1] not in LEGAL_PAIRS
        self.before = role[:1]
        if not _INK.search(text):
            self.blank += 1
            return True, False
        if again:
            self.duplicate += 1
            return True, False
        cut = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")[-1] not in ".!?"
        self.truncated += cut
        return False, cut

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.distinct


def _edits(turns, search: Repair, faults: _Faults) -> Iterator[tuple]:
    for turn, role, text, again in turns:
        must_go, cut = faults.of(turn, role, text, again)
        yield from search.add(turn, role, text, must_go, cut)
    yield from search.finish()


def _write_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "position", "edit", "turn", "role", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
    out: list[tuple] = []

    def batch():
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    for key, turns in _dialogues(batches):
        for position, edit in enumerate(_edits(turns, Repair(), _Faults())):
            out.append((key, position, *edit))
            if len(out) >= _BATCH_TURNS:
                yield batch()
                out.clear()
    if out:
        yield batch()


def _write_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
             "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    out: list[tuple] = []

    def batch():
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    for key, turns in _dialogues(batches):
        search, faults = Repair(), _Faults()
        digest, joint, audit = hashlib.sha256(), "", []
        for letter, _, role, text in _edits(turns, search, faults):
            audit.append(letter)
            if letter != "D":
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        out.append((key, faults.gaps, faults.blank, faults.duplicate, faults.truncated,
                    faults.illegal, search.cost, "".join(audit), digest.hexdigest()))
        if len(out) >= _BATCH_TURNS:
            yield batch()
            out.clear()
    if out:
        yield batch()


def _in_order(turns: DataFrame) -> DataFrame:
    """Dialogues side by side, turns in order, with ``again`` on repeated ones.

    One shuffle by dialogue serves both the search for repeats and the order.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (rows.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every dialogue, one row per edit.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns
    count in the order of ``turn`` (nulls first, ties by role and text); a null role or
    text counts as one space.  Turns without text and turns that repeat an earlier
    one are deleted.  Returns ``conv_id, position, edit, turn, role, text``: leave out
    the rows with edit D for the repaired dialogues.  An empty table gives no rows.
    """
    return _in_order(turns).mapInArrow(
        _write_turns, "conv_id long, position long, edit string, turn long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of every dialogue in one row.

    Reads turns as :func:`repaired_turns` does.  Returns ``conv_id``; ``gaps`` (numbers
    missing between the first and last turn); the turns that are ``blank``, else
    ``duplicate``, else ``truncated`` (not ended by ``.``, ``!`` or ``?``); ``illegal`` (neighbours
    whose roles may not follow each other); ``cost`` and ``audit`` (the letters of the
    edits); and ``repaired_sha256`` of the repaired turns as ``role:text`` lines.
    """
    return _in_order(turns).mapInArrow(
        _write_reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                        "illegal long, cost long, audit string, repaired_sha256 string")
