"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

A suffix is *small* if it sorts before the one that starts a byte later. The leftmost
small suffixes of all stretches are sorted by the pieces of text between them; their
order then induces that of every other suffix in two sweeps over the 256 buckets of
first bytes. Each sweep moves whole runs of a bucket at once, so a text costs a few
array operations for each bucket instead of a step for each byte.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given that of the leftmost small ones."""
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = np.empty(len(text), np.int32)
    seeds = np.split(leftmost[np.argsort(text[leftmost], kind="stable")], np.cumsum(np.bincount(text[leftmost], minlength=256))[:-1])
    used = np.flatnonzero(sizes)

    def spread(suffixes: np.ndarray, kind: bool, at: np.ndarray, step: int) -> None:
        """Give the suffixes one byte to the left, if of this ``kind``, the next free places of their buckets."""
        before = suffixes[suffixes > 0] - 1
        before = before[small[before] == kind]
        byte = text[before]
        by_byte = np.argsort(byte, kind="stable")
        byte = byte[by_byte]
        count = np.bincount(byte, minlength=256)
        nth = np.arange(len(byte)) - (np.cumsum(count) - count)[byte]
        order[at[byte] + (nth if step > 0 else -1 - nth)] = before[by_byte]
        at += step * count

    head = starts.copy()
    order[head[text[-1]]] = len(text) - 1
    head[text[-1]] += 1
    for c in used:
        done = starts[c]
        while done < head[c]:
            run, done = order[done:head[c]], head[c]
            spread(run, False, head, 1)
        spread(seeds[c], False, head, 1)
    tail = ends.copy()
    for c in used[::-1]:
        done = ends[c]
        while tail[c] < done:
            run, done = order[tail[c]:done][::-1], tail[c]
            spread(run, True, tail, -1)
        spread(order[starts[c]:head[c]][::-1], True, tail, -1)
    return order


def _names(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """For each leftmost small suffix, in text order, the rank of the piece of text up to the next one."""
    length = np.zeros(len(text), np.int32)
    length[leftmost] = np.diff(leftmost, append=len(text))
    a, b = ordered[:-1], ordered[1:]
    # The last piece runs to the end of the text, so no other equals it.
    same = (length[a] == length[b]) & (np.maximum(a, b) != leftmost[-1])
    open_ = np.flatnonzero(same)
    step = 0
    while len(open_):
        differ = text[a[open_] + step] != text[b[open_] + step]
        same[open_[differ]] = False
        open_ = open_[~differ]
        open_ = open_[length[a[open_]] > step]
        step += 1
    name = np.empty(len(text), np.int64)
    name[ordered] = np.concatenate([[0], np.cumsum(~same)])
    return name[leftmost]


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of ranks, by doubling the length that is compared."""
    step = 1
    while True:
        following = np.zeros(len(names), np.int64)
        following[:-step] = names[step:] + 1
        pair = names * (len(names) + 1) + following
        order = np.argsort(pair)
        pair = pair[order]
        rank = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        if rank[-1] == len(names) - 1:
            return order
        names = np.empty_like(names)
        names[order] = rank
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes), in ascending order of the suffixes."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    run_ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rising = np.append(text[run_ends[:-1] + 1] > text[run_ends[:-1]], False)
    small = np.repeat(rising, np.diff(run_ends, prepend=-1))
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    order = _induce(text, small, leftmost)
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        names = _names(text, leftmost, order[is_leftmost[order]])
        order = _induce(text, small, leftmost[_order_of_names(names)])
    return order


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in ``order``.

    If the bytes to the left of both are equal, the value is one less than that of the
    position before. Only the other positions are compared.
    """
    size = len(text)
    place = np.arange(size)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    compared = (before <= 0) | (place == 0)
    compared[~compared] = text[place[~compared] - 1] != text[before[~compared] - 1]
    value = np.zeros(size, np.int64)
    words = np.ndarray(size, "<u8", np.concatenate([text, np.zeros(8, np.uint8)]).tobytes(), strides=(1,))
    open_ = np.flatnonzero(compared & (before >= 0))
    limit = size - np.maximum(place, before)
    for width in (8, 1):
        todo = open_
        while len(todo):
            todo = todo[value[todo] < limit[todo]]
            a, b = words[todo + value[todo]], words[before[todo] + value[todo]]
            same = a == b if width == 8 else (a ^ b) & np.uint64(255) == 0
            todo = todo[same]
            value[todo] += width
    value = np.minimum(value, limit)
    source = np.maximum.accumulate(np.where(compared, place, 0))
    return value[source] - (place - source)
