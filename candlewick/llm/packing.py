"""Simple-8b: unsigned integers packed into 64-bit words, as many per word as their size allows.

The upper four bits of a word are its selector, which says how many values of how many bits the other
60 hold. Values above 60 bits are escaped: their word holds the place of the value in a list of its own.
Words are packed and unpacked by selector, all words with the same one at once.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, by selector. Selector 0 is the escape.
LAYOUTS = ((1, 60), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8),
           (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = 0
LONGEST = max(count for count, _ in LAYOUTS)
PAYLOAD = np.uint64((1 << 60) - 1)
SELECTOR_SHIFT = np.uint64(60)


def _shifts(count: int, bits: int) -> np.ndarray:
    return np.arange(count, dtype=np.uint64) * np.uint64(bits)


def _words_at(padded: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and its selector: the one that holds most of the next values.

    ``padded`` has zeros behind its ``size`` values, which may fill up the last word.
    """
    selectors = np.full(size, len(LAYOUTS) - 1, np.int8)
    largest, reach = padded, 1  # of the next ``reach`` values
    for selector in range(len(LAYOUTS) - 2, 0, -1):
        count, bits = LAYOUTS[selector]
        largest = np.maximum(largest[:reach - count], largest[count - reach:])
        reach = count
        fits = largest[:size] < np.uint64(1 << bits)  # what fits here also fits the ones before
        if not fits.any():
            break
        selectors -= fits
    selectors[padded[:size] > PAYLOAD] = ESCAPE
    following = np.append(np.arange(size) + np.array([count for count, _ in LAYOUTS])[selectors], size)
    following = far = np.minimum(following, size)
    for _ in range(5):
        far = far[far]
    firsts, at = [], 0  # every 32nd word is found in turn, those between them all at once
    while at < size:
        firsts.append(at)
        at = far.item(at)
    starts = [np.array(firsts, dtype=np.int64)]
    for _ in range(31):
        starts.append(following[starts[-1]])
    starts = np.stack(starts, axis=1).ravel()
    starts = starts[starts < size]
    return starts, selectors[starts]


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold unsigned values, and the list of escaped ones."""
    size = len(values)
    padded = np.append(values.astype(np.uint64), np.zeros(LONGEST, np.uint64))
    starts, selectors = _words_at(padded, size)
    words = selectors.astype(np.uint64) << SELECTOR_SHIFT
    for selector in np.unique(selectors):
        chosen = selectors == selector
        if selector == ESCAPE:
            words[chosen] |= np.arange(chosen.sum(), dtype=np.uint64)
            continue
        count, bits = LAYOUTS[selector]
        held = padded[starts[chosen][:, None] + np.arange(count)]
        words[chosen] |= np.bitwise_or.reduce(held << _shifts(count, bits), axis=1)
    return words, padded[padded > PAYLOAD]


def unpack(words: np.ndarray, escaped: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` values that the words hold."""
    selectors = (words >> SELECTOR_SHIFT).astype(np.int64)
    counts = np.array([count for count, _ in LAYOUTS])[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        chosen = selectors == selector
        payload = words[chosen] & PAYLOAD
        if selector == ESCAPE:
            values[starts[chosen]] = escaped[payload.astype(np.int64)]
            continue
        count, bits = LAYOUTS[selector]
        mask = np.uint64((1 << bits) - 1)
        values[starts[chosen][:, None] + np.arange(count)] = (
            payload[:, None] >> _shifts(count, bits)) & mask
    return values[:size]
