"""A compression-style language model: bit predictors from hashed contexts, mixed online.

A text is a sequence of symbols, bytes or numbered words, and each symbol a path
of yes-no decisions, short for frequent symbols. For every decision several
contexts, hashed into tables, tell how the decision went after them in the
corpus. Their logits are summed under weights that are chosen by how many of the
contexts are known, and that follow each text as it is read: a block of symbols
is scored with the weights learned before it.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from logweave.llm.alignment import spread

#: Table slots of each context of a byte, as a power of two.
SLOT_BITS = 22
#: The contexts: the last bytes, or the current word so far with some words before it.
LAST, WORDS = (3, 5), (0, 1)
CONTEXTS = len(LAST) + len(WORDS)
#: Bytes, or words, that are scored before the weights are refined.
BLOCK, WORD_BLOCK = 1024, 128
#: Texts that are scored together, so that what is computed for them stays in the processor's cache.
TEXTS = 32
#: A 16-bit count that is so high is emptied; see :class:`Totals`.
HALF = 2**15
#: Symbols after a context whose decisions are counted together, less than half of what a count holds. Each has up to dozens of them.
PAIRS = HALF - 1
#: Steps of a stored logit per unit, and of the table of costs.
STEP, FINE = 16, 64
SPACE, END = 32, 10
FACTOR = 0x9E3779B97F4A7C15


@dataclass(slots=True)
class ByteCode:
    """The decisions for each byte or other symbol: ``nodes`` and ``bits`` from ``starts`` on, ``sizes`` of them."""

    starts: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> ByteCode:
        """The code with the fewest decisions for symbols that occur so often. Each of them, two at least, has one."""
        heap = [(int(n) + 1, byte) for byte, n in enumerate(counts)]
        heapq.heapify(heap)
        children = {}
        while len(heap) > 1:
            (low, one), (high, other) = heapq.heappop(heap), heapq.heappop(heap)
            fresh = len(counts) + len(children)
            children[fresh] = (one, other)
            heapq.heappush(heap, (low + high, fresh))
        paths, waiting, number = {}, [(heap[0][1], ())], 0
        for node, path in waiting:  # level by level, so that frequent decisions have small numbers
            if node not in children:
                paths[node] = path
                continue
            waiting += [(child, (*path, 2 * number + bit)) for bit, child in enumerate(children[node])]
            number += 1
        sizes = np.array([len(paths[byte]) for byte in range(len(counts))])
        flat = np.array([step for byte in range(len(counts)) for step in paths[byte]])
        return cls(np.cumsum(sizes) - sizes, sizes, (flat >> 1).astype(np.uint32), (flat & 1).astype(np.uint8))

    def decisions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many decisions each byte takes, and the nodes and bits of all of them."""
        sizes = self.sizes[data]
        places = spread(self.starts[data], sizes)
        return sizes, self.nodes[places], self.bits[places]


def hashed_contexts(data: np.ndarray) -> np.ndarray:
    """A hash of every context at each byte, a row per context. Texts end in a line end and know nothing of each other."""
    factor, n = FACTOR | 1, len(data)
    inverse = pow(factor, -1, 2**64)
    powers, undone = (np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64))) for base in (factor, inverse))
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n]))
    at, before = np.arange(n), np.append(END, data[:-1])
    text = np.maximum.accumulate(np.where(before == END, at, 0))
    word = np.maximum.accumulate(np.where((before == END) | (before == SPACE), at, 0))
    starts = [np.maximum(at - size, text) for size in LAST]
    for back in range(max(WORDS) + 1):
        word = np.maximum(word[np.maximum(word - 1, 0)], text) if back else word
        starts += [word] if back in WORDS else []
    hashes = np.empty((CONTEXTS, n), np.uint32)
    for k, start in enumerate(starts):
        own = (sums[:n] - sums[start]) * undone[start] + (at - start).astype(np.uint64)
        hashes[k] = (own ^ (own >> np.uint64(29))) * np.uint64(factor) >> np.uint64(64 - SLOT_BITS)
    return hashes


def hashed_words(words: np.ndarray, firsts: np.ndarray, slot_bits: int) -> np.ndarray:
    """A hash of every context at each word: nothing, the last word, the last two, and the one before the last.

    ``words`` are numbers from -1 on; ``firsts`` are the places where texts start.
    """
    last = np.append(0, words[:-1] + 2).astype(np.uint64)
    last[firsts] = 0
    older = np.append(np.uint64(0), last[:-1])
    older[firsts] = 0
    hashes = np.empty((CONTEXTS, len(words)), np.uint32)
    for k, context in enumerate((np.zeros_like(last), last << np.uint64(2) | np.uint64(1), (last << np.uint64(32) | older) << np.uint64(2) | np.uint64(2), older << np.uint64(2) | np.uint64(3))):
        context *= np.uint64(FACTOR)
        hashes[k] = (context ^ (context >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - slot_bits)
    return hashes


def no_counts(slot_bits: int = SLOT_BITS, kind: type[np.integer] = np.int32) -> np.ndarray:
    """Two counts for every slot of every context."""
    return np.zeros((CONTEXTS, 2 << slot_bits), kind)


@dataclass(slots=True)
class Totals:
    """Counts of a whole task in half the memory: 16 bits each, and ``halves`` tells how often one was half full and emptied."""

    counts: np.ndarray
    halves: Counter[int]

    @classmethod
    def none(cls, slot_bits: int = SLOT_BITS) -> Totals:
        """Two counts for every slot of every context, all 0."""
        return cls(no_counts(slot_bits, np.uint16), Counter())

    def empty(self, context: int, slots: np.ndarray) -> None:
        """Empty those of the slots, just counted up by less than half, that are half full."""
        own = self.counts[context]
        full = np.unique(slots[own[slots] >= HALF])
        own[full] -= np.uint16(HALF)
        self.halves.update((full + context * len(own)).tolist())

    def slices(self, size: int) -> Iterator[np.ndarray]:
        """The counts of all contexts, one after the other, in slices of ``size``."""
        flat, halves = self.counts.reshape(-1), np.array(sorted(self.halves.items()), np.int64).reshape(-1, 2)
        for start in range(0, len(flat), size):
            own = flat[start : start + size]
            first, stop = np.searchsorted(halves[:, 0], (start, start + size))
            if first < stop:
                own = own.astype(np.int64)
                own[halves[first:stop, 0] - start] += HALF * halves[first:stop, 1]
            yield own


def count(data: np.ndarray, code: ByteCode, counts: np.ndarray | Totals) -> None:
    """Add to ``counts`` how often each decision for a byte went either way in every context."""
    count_after(hashed_contexts(data), data, code, counts)


def count_after(contexts: np.ndarray, symbols: np.ndarray, code: ByteCode, counts: np.ndarray | Totals) -> None:
    """Add to ``counts`` how often each decision for a symbol went either way after its hashed contexts."""
    totals = counts if isinstance(counts, Totals) else None
    tables = totals.counts if totals else counts
    width, slots_of_context = (len(code.sizes) - 1).bit_length(), tables.shape[1] // 2
    kind = np.uint32 if slots_of_context << width <= 2**32 else np.uint64
    following = symbols.astype(kind)
    for context, (hashes, own) in enumerate(zip(contexts, tables, strict=True)):
        pairs = hashes.astype(kind)
        pairs <<= kind(width)
        pairs |= following
        pairs.sort()
        for at in range(0, len(pairs), PAIRS):
            # A symbol that often follows the same context is counted at once.
            some = pairs[at : at + PAIRS]
            firsts = np.flatnonzero(np.append(True, some[1:] != some[:-1]))
            times = np.diff(firsts, append=len(some)).astype(own.dtype)
            some = some[firsts]
            sizes, nodes, bits = code.decisions(some & kind(2**width - 1))
            slots = np.repeat((some >> kind(width)).astype(np.uint32), sizes)
            slots += nodes
            slots &= np.uint32(slots_of_context - 1)
            slots <<= np.uint32(1)
            slots |= bits
            np.add.at(own, slots, np.repeat(times, sizes))
            if totals:
                totals.empty(context, slots)


def logits(counts: np.ndarray) -> np.ndarray:
    """Logits of pairs of counts in steps of 1 / STEP, as bytes; 0 where nothing was counted."""
    no, yes = counts[0::2] + 0.4, counts[1::2] + 0.4
    return np.clip(np.rint(STEP * np.log(yes / no)), -127, 127).astype(np.int8)


_LOGIT = (np.arange(-16 * FINE, 16 * FINE + 1) / FINE).astype(np.float32)
_COST = np.logaddexp(0, -_LOGIT.astype(float)) / np.log(2)
_MISS = (1 / (1 + np.exp(_LOGIT))).astype(np.float32)


@dataclass(slots=True)
class MixingModel:
    """The code and a table of logits per context. Every text starts with equal weights."""

    code: ByteCode
    tables: np.ndarray

    def costs(self, texts: list[bytes], weight: float = 0.4, rate: float = 0.03) -> np.ndarray:
        """Bits that each text takes, byte by byte. Each text ends in a line end and has no other."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        return self.costs_after(hashed_contexts(data), data, np.array([len(text) for text in texts], np.int64), BLOCK, weight, rate)

    def costs_after(self, hashes: np.ndarray, symbols: np.ndarray, lengths: np.ndarray, block: int, weight: float = 0.4, rate: float = 0.03) -> np.ndarray:
        """Bits that texts of so many symbols take after their hashed contexts."""
        ends, gates, last_slot = np.cumsum(lengths), CONTEXTS + 1, np.uint32(self.tables.shape[1] - 1)
        starts = ends - lengths
        known = np.zeros(len(symbols), np.uint8)
        for table, own in zip(self.tables, hashes, strict=True):
            known += table.take(own) != 0
        weights = np.full((CONTEXTS, gates, len(lengths)), weight / STEP, np.float32)
        total = np.zeros(len(lengths))
        waiting = np.flatnonzero(lengths)
        while len(waiting):
            for at in range(0, len(waiting), TEXTS):
                active = waiting[at : at + TEXTS]
                stops = np.minimum(starts[active] + block, ends[active])
                own = stops - starts[active]
                rows = spread(starts[active], own)
                # Symbols under the same weights stand together: by how many contexts are known, then by text.
                gate = known[rows]
                found = np.bincount(gate * np.int64(len(active)) + np.repeat(np.arange(len(active)), own), minlength=gates * len(active))
                rows = rows[np.argsort(gate, kind="stable")]
                groups = np.flatnonzero(found)
                gate, text = groups // len(active), active[groups % len(active)]
                sizes, nodes, bits = self.code.decisions(symbols[rows])
                decisions = np.add.reduceat(sizes, np.cumsum(found[groups]) - found[groups])
                firsts = np.cumsum(decisions) - decisions
                inputs, mixed = np.empty((CONTEXTS, len(nodes)), np.float32), np.zeros(len(nodes), np.float32)
                for k in range(CONTEXTS):
                    slots = np.repeat(hashes[k].take(rows), sizes)
                    slots += nodes
                    slots &= last_slot
                    inputs[k] = self.tables[k].take(slots)
                    mixed += np.repeat(weights[k, gate, text], decisions) * inputs[k]
                sign = bits.astype(np.float32) * 2 - 1
                place = (np.clip(mixed * sign, -15.9, 15.9) * FINE + (16 * FINE + 0.5)).astype(np.int64)
                total += np.bincount(text, np.add.reduceat(_COST.take(place), firsts), len(total))
                if (stops < ends[active]).any():
                    inputs *= _MISS.take(place) * sign
                    weights[:, gate, text] += rate / STEP**2 / np.sqrt(decisions) * np.add.reduceat(inputs, firsts, axis=1)
                starts[active] = stops
            waiting = waiting[starts[waiting] < ends[waiting]]
        return total
