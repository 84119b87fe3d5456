"""A piece vocabulary compiled into a deterministic transducer.

Byte-pair segmentation looks global (the best-scored merge anywhere comes first), but it has a
local form: a sequence of pieces is the segmentation of its text exactly when every two
neighbours, taken alone, segment into themselves. So every prefix of a text has one last piece,
and reading one more character needs only the last pieces of the few positions from which a
piece may still be running. That is a finite state. Each transition is annotated with the change
in the number of emitted pieces, and each state with the piece that ends there.

States are compiled on first use and kept for the life of the Python worker. When the table is
full it is started afresh, so its memory is bounded whatever the texts hold.

Texts are cut into chunks that are read side by side, each from a likely entry state. Every chunk has a
map from entry states to exit states and piece counts. The maps grow until each holds all states in
which the chunk before it can leave, and are then composed by a parallel prefix scan: first over one chunk,
then over two, four and so on. Chunks of equal text share a map, so a text that repeats one character takes
about as many passes as any other.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from hashlib import blake2b

import numpy as np

SPACE = "▁"
FREE = -1  # stands for any last piece that cannot merge with what follows
UNKNOWN = -2  # a character outside the vocabulary, spelled as bytes
CHUNK = 256
LOOK_BACK = 24
TABLE_CELLS = 24_000_000
LOW = (1 << 32) - 1


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges from ``low`` to before ``high``, and which range each is of."""
    of = np.repeat(np.arange(len(low)), high - low)
    return np.arange(len(of)) - (np.cumsum(high - low) - (high - low))[of] + low[of], of


class Segmenter:
    """Segments texts as the vocabulary in ``model_file`` does, without begin, end or special pieces."""

    def __init__(self, model_file: str, chunk: int = CHUNK, look_back: int = LOOK_BACK, cells: int = TABLE_CELLS):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        skipped = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.byte_ids = np.full(256, -1, np.int32)
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[int(model.id_to_piece(i)[1:-1], 16)] = i
        self.pieces = {model.id_to_piece(i): i for i in ids if not any(f(i) for f in skipped)}
        self.score = {p: model.get_score(i) for p, i in self.pieces.items()}
        if (self.byte_ids < 0).any() or any(c not in self.pieces for c in set("".join(self.pieces))):
            raise ValueError("the vocabulary must hold every byte, and every character of its pieces")
        if model.normalize(" a ﬁ  ") != f"{SPACE * 2}a ﬁ{SPACE * 2}" or model.encode("ab \n ba" * 3) != self._reference("ab \n ba" * 3):
            raise ValueError("only merge-based vocabularies that keep texts unchanged are supported")
        self.text_of = {i: p for p, i in self.pieces.items()}
        self.size = np.ones(model.vocab_size(), np.int32)
        for p, i in self.pieces.items():
            self.size[i] = len(p)
        self.chunk, self.look_back, self.cells = chunk, look_back, cells
        self._compile_trie()
        self._pairs: dict[int, bool] = {}
        self._restart()

    # The vocabulary ----------------------------------------------------------------------------

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by repeated best merge, the leftmost first where scores tie."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(self.score.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best = max((x for x in scored if x[0] is not None), key=lambda x: (x[0], -x[1]), default=None)
            if best is None:
                break
            i = best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _reference(self, text: str) -> list[int]:
        out: list[int] = []
        for p in self.merge(SPACE + text.replace(" ", SPACE)):
            out += [self.pieces[p]] if p in self.pieces else [int(self.byte_ids[b]) for b in p.encode()]
        return out

    def _compile_trie(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.ends: list[int] = [FREE]
        self.inner = set()
        for piece, i in self.pieces.items():
            node = 0
            for c in piece:
                child = self.next[node].get(c)
                if child is None:
                    child = self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.ends.append(FREE)
                node = child
            self.ends[node] = i
            self.inner.update(zip(piece, piece[1:]))

    def follows(self, a: int, b: int) -> bool:
        """Whether piece ``b`` may stand after piece ``a`` in a segmentation."""
        key = (a + 1) << 32 | b
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) > 1_000_000:
                self._pairs.clear()
            left = [] if a == FREE else [self.text_of[a]]
            known = self._pairs[key] = self.merge("".join(left) + self.text_of[b]) == [*left, self.text_of[b]]
        return known

    # The transducer ----------------------------------------------------------------------------

    def _restart(self) -> None:
        start = self._packed([(0, FREE, 0)])
        self.state_of, self.states = {start: 0}, [start]
        self.column = np.full(0x110000, -1, np.int32)
        self.columns: list[str] = []
        self._allot(self.cells // 128, 128)

    def _allot(self, states: int, columns: int) -> None:
        """Room for so many states. Pages of these arrays take no memory until they are written to."""
        old = (self.table, self.emitted, self.last) if len(self.states) > 1 else ()
        self.table = np.zeros((states, columns), np.int32)  # the next state plus 1; 0: not compiled yet
        self.emitted = np.zeros((states, columns), np.int8)
        self.last = np.zeros(states, np.int32)
        self.last[0] = FREE
        for new, known in zip((self.table, self.emitted, self.last), old):
            n = len(self.states)
            if new.ndim == 1:
                new[:n] = known[:n]
            else:
                new[:n, : known.shape[1]] = known[:n]

    @staticmethod
    def _packed(items: list[tuple[int, int, int]]) -> bytes:
        return array("i", [x for item in items for x in item]).tobytes()

    def full(self) -> bool:
        return len(self.states) * self.table.shape[1] > 0.8 * self.cells

    def _add_columns(self, codes: np.ndarray) -> None:
        for code in np.unique(codes[self.column[codes] < 0]).tolist():
            self.column[code] = len(self.columns)
            self.columns.append(chr(code))
        if len(self.columns) > self.table.shape[1]:
            width = 2 ** len(self.columns).bit_length()
            self._allot(max(self.cells // width, 2 * len(self.states)), width)

    def _step(self, state: int, column: int) -> None:
        """Compile one transition."""
        c = self.columns[column]
        if c not in self.next[0]:
            to, piece, change = [(0, FREE, 0), (UNKNOWN,) * 3], UNKNOWN, len(c.encode("utf-8", "surrogatepass"))
        else:
            running, piece, change = [], None, 0
            items = array("i", self.states[state])
            for node, last, since in zip(items[::3], items[1::3], items[2::3]):
                child = self.next[node].get(c) if node >= 0 else None
                if child is None:
                    continue
                if node == 0 and last != FREE and (self.text_of[last][-1], c) not in self.inner:
                    last = FREE
                if piece is None and self.ends[child] != FREE and self.follows(last, self.ends[child]):
                    piece, change = self.ends[child], 1 - since
                if self.next[child]:
                    running.append((child, last, since))
            to = [*((n, p, s + change) for n, p, s in running), (0, piece, 0)]
        key = self._packed(to)
        if key not in self.state_of:
            if len(self.states) == len(self.table):
                self._allot(2 * len(self.table), self.table.shape[1])
            self.state_of[key] = len(self.states)
            self.last[len(self.states)] = piece
            self.states.append(key)
        self.table[state, column] = self.state_of[key] + 1
        self.emitted[state, column] = change

    def _read(self, codes: np.ndarray, state: np.ndarray, starts: np.ndarray, ends: np.ndarray, path: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Read ``codes[starts:ends]`` of all chunks side by side, from ``state``: exit states and pieces emitted."""
        order = np.argsort(starts - ends, kind="stable")  # the longest first, so those still running are a prefix
        state, starts, length = state[order].astype(np.int64), starts[order], (ends - starts)[order]
        count = np.zeros(len(order), np.int64)
        running = len(order)
        for i in range(int(length[0]) if len(order) else 0):
            while length[running - 1] <= i:
                running -= 1
            at = starts[:running] + i
            now, column = state[:running], codes[at]
            width = self.table.shape[1]
            cell = now * width + column
            to = self.table.ravel()[cell]
            if (missing := to == 0).any():
                for key in np.unique(cell[missing]).tolist():
                    self._step(key // width, key % width)
                cell = now * self.table.shape[1] + column
                to = self.table.ravel()[cell]
            count[:running] += self.emitted.ravel()[cell]
            state[:running] = to - 1
            if path is not None:
                path[at] = self.last[to - 1]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back], count[back]

    def _composed(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, goes_on: np.ndarray, read: tuple) -> tuple[np.ndarray, np.ndarray]:
        """The true entry state and the pieces of every chunk. ``goes_on``: whether it continues the text of the chunk before;
        ``read``: entry states, exit states and pieces of one reading of all chunks, in which first chunks enter in state 0."""
        known: dict[bytes, int] = {}
        kind = np.array([known.setdefault(blake2b(codes[a:b], digest_size=16).digest(), len(known)) for a, b in zip(starts.tolist(), ends.tolist())])
        example = np.unique(kind, return_index=True)[1]
        follows = np.unique((kind[:-1] << 32 | kind[1:])[goes_on[1:]])
        keys, at = np.unique(kind << 32 | read[0], return_index=True)  # kind of chunk and entry state
        leaves, count = read[1][at], read[2][at]
        new, exits = keys, leaves
        while len(new):  # every state in which a chunk can leave is an entry state of those that follow it
            link, of = _spread(np.searchsorted(follows, new >> 32 << 32), np.searchsorted(follows, (new >> 32) + 1 << 32))
            new = np.setdiff1d((follows[link] & LOW) << 32 | exits[of], keys)
            where = example[new >> 32]
            exits, pieces = self._read(codes, new & LOW, starts[where], ends[where], None)
            keys, leaves, count = (np.concatenate(x) for x in ((keys, new), (leaves, exits), (count, pieces)))
            order = np.argsort(keys, kind="stable")
            keys, leaves, count = keys[order], leaves[order], count[order]
        first = np.searchsorted(keys, kind << 32)
        entry, chunk = _spread(first, np.searchsorted(keys, kind + 1 << 32))  # the maps of all chunks, one after another
        offset = np.searchsorted(chunk, np.arange(len(kind))) - first
        after = np.minimum(chunk + 1, len(kind) - 1)
        state = np.where(goes_on[after], leaves[entry], 0)
        jump = np.searchsorted(keys, kind[after] << 32 | state) + offset[after]
        jump[chunk == len(kind) - 1] = len(jump) - 1
        true = np.searchsorted(keys, kind[:1] << 32) + offset[:1]
        while len(true) < len(kind):  # ``jump`` leads over as many chunks as are known
            true = np.concatenate([true, jump[true[: len(kind) - len(true)]]])
            jump = jump[jump]
        return keys[entry[true]] & LOW, count[entry[true]]

    # Whole texts -------------------------------------------------------------------------------

    def _transfer(self, texts: list[str], with_path: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]:
        """Bounds of the texts among all characters, pieces per text, the characters, and the piece ending at each."""
        if self.full():
            self._restart()
        marked = [SPACE + t if t else "" for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in marked])]).astype(np.int64)
        raw = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
        raw = np.where(raw == 32, ord(SPACE), raw)
        self._add_columns(raw)
        codes = self.column[raw]
        path = np.empty(len(codes), np.int32) if with_path else None
        chunks = -(-(bounds[1:] - bounds[:-1]) // self.chunk)
        text = np.repeat(np.arange(len(texts)), chunks)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        starts = bounds[:-1][text] + nth * self.chunk
        ends = np.minimum(starts + self.chunk, bounds[1:][text])
        entry, _ = self._read(codes, np.zeros(len(text), np.int64), np.maximum(starts - self.look_back, bounds[:-1][text]), starts, None)
        leaves, count = self._read(codes, entry, starts, ends, path)
        if ((nth[1:] > 0) & (entry[1:] != leaves[:-1])).any():
            guess = entry
            entry, count = self._composed(codes, starts, ends, nth > 0, (guess, leaves, count))
            if path is not None and len(wrong := np.flatnonzero(entry != guess)):
                self._read(codes, entry[wrong], starts[wrong], ends[wrong], path)
        return bounds, np.bincount(text, count, len(texts)).astype(np.int64), raw, path

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of pieces of each text."""
        return self._transfer(texts, False)[1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after another, and the number of them for each text.

        The last piece at every position is known after reading forwards. The segmentation is the
        chain of last pieces from the end of a text back to its start. Every chunk follows it by
        itself, entering from a few characters beyond its end; a chunk whose guess differs from
        where the chunk after it arrives is followed again.
        """
        bounds, counts, raw, path = self._transfer(texts, True)
        sizes = np.where(path < 0, 1, self.size[path])  # a character spelled as bytes is one position
        chunks = -(-(bounds[1:] - bounds[:-1]) // self.chunk)
        text = np.repeat(np.arange(len(texts)), chunks)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        starts = bounds[:-1][text] + nth * self.chunk
        ends = np.minimum(starts + self.chunk, bounds[1:][text])
        chosen = np.zeros(len(raw) + 1, bool)  # where a piece of the segmentation ends

        def follow(at: np.ndarray, to: np.ndarray, mark: bool) -> np.ndarray:
            """From ``at`` back to the first boundary not after ``to``."""
            at, live = at.copy(), np.flatnonzero(at > to)
            while len(live):
                here = at[live]
                if mark:
                    chosen[here] = True
                at[live] = here = here - sizes[here - 1]
                live = live[here > to[live]]
            return at

        entry = follow(np.minimum(ends + self.look_back, bounds[1:][text]), ends, False)
        arrives = follow(entry, starts, True)
        while True:
            wrong = np.flatnonzero((nth[1:] > 0) & (entry[:-1] != arrives[1:]))
            if not len(wrong):
                break
            for a, b in zip(starts[wrong].tolist(), ends[wrong].tolist()):
                chosen[a + 1 : b + 1] = False
            entry[wrong] = arrives[wrong + 1]
            arrives[wrong] = follow(entry[wrong], starts[wrong], True)
        at = np.flatnonzero(chosen) - 1
        ids = path[at]
        if (odd := np.flatnonzero(ids == UNKNOWN)).size:
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in raw[at[odd]].tolist()]
            long = np.ones(len(ids), np.int64)
            long[odd] = [len(s) for s in spelled]
            first = np.cumsum(long) - long
            ids = np.repeat(ids, long)
            byte_at = np.repeat(first[odd], long[odd]) + np.concatenate([np.arange(len(s)) for s in spelled])
            ids[byte_at] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of sequences of piece ids, given one after another."""
        if not hasattr(self, "_spelled"):
            self._spelled = np.array([self.text_of.get(i, "").replace(SPACE, " ").encode() for i in range(len(self.size))], object)
            for b, i in enumerate(self.byte_ids.tolist()):
                self._spelled[i] = bytes([b])
        spelled, out, at = self._spelled[ids], [], 0
        for n in counts.tolist():
            out.append(b"".join(spelled[at : at + n]).decode("utf-8", "replace")[1:])
            at += n
        return out


@lru_cache(maxsize=2)
def segmenter(model_file: str) -> Segmenter:
    """The vocabulary of ``model_file``, compiled once for each Python worker."""
    return Segmenter(model_file)
