"""Estimate how hard a value is to guess for an attacker who knows common password patterns (after Wheeler, 2016).

The value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans. Each segment costs
the base-2 logarithm of the guesses it requires, and the value's cost is that of the minimum-cost segmentation.
"""

import re
import string
from array import array
from collections.abc import Iterator, Mapping, Sequence
from heapq import merge
from math import inf, log2
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np

# Common passwords and words used in placeholders and variable names, roughly in the order an attacker would try them.
COMMON_WORDS = tuple("""
    password admin secret test example changeme pass token key api your my here the default user root login welcome
    letmein qwerty iloveyou monkey dragon master hello sunshine princess football baseball shadow superman batman
    trustno hunter love god money freedom whatever summer winter spring autumn michael jordan charlie jessica computer
    internet guest demo sample dummy fake mock placeholder redacted hidden removed insert enter replace change me this
    new old none null nil true false empty undefined required optional invalid incorrect wrong correct expired missing
    string value name access auth client private public config env self get read foo bar baz temp local dev prod
    """.split())
# Unshifted and shifted rows of a US keyboard. Each row is offset half a key to the right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
KEYBOARD_LAYOUTS = [
    {
        key: (y, x)
        for rows in layers
        for y, row in enumerate(rows)
        for x, key in enumerate(row)
    }
    for layers in (
        (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS),
        ([string.ascii_lowercase], [string.ascii_uppercase]),
    )
]
LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "@4310$57", string.ascii_lowercase + "aaeiosst"
)

DAY = r"(?:0[1-9]|[12]\d|3[01])"
MONTH = r"(?:0[1-9]|1[0-2])"
YEAR = r"(?:19|20)\d\d"
DATE_PATTERNS = [(re.compile(f"(?=({YEAR}))", re.ASCII), 200)] + [
    (
        re.compile(rf"(?=({first}([-/._]?){second}\2{third}))", re.ASCII),
        3 * 366 * num_years,
    )
    for year, num_years in ((YEAR, 200), (r"\d\d", 100))
    for first, second, third in (
        (DAY, MONTH, year),
        (MONTH, DAY, year),
        (year, MONTH, DAY),
    )
]
CHARSET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
PATTERN_KIND_BITS = log2(5)
# A walk is three or more adjacent keys or letters. Its cost covers the first key, each step and each direction taken.
STEP_BITS = 0.5
TURN_BITS = log2(len(ADJACENT_KEY_OFFSETS))
WALK_START_BITS = [
    log2(len(layout)) + 2 * STEP_BITS + TURN_BITS for layout in KEYBOARD_LAYOUTS
]
MIN_PROBE_LENGTH = 16

# (period, start, stop): each character in [start, stop) equals the one `period` positions earlier.
Run = tuple[int, int, int]


class Segment(NamedTuple):
    """A span from `start` to `end` (exclusive) that matches one `kind` of pattern, with its cost in `bits`."""

    kind: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimates guess cost using a ranked dictionary of lower-case words, where earlier words are guessed first."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self._ranks = {word: rank for rank, word in enumerate(dict.fromkeys(words), 1)}
        self._prefixes = {
            word[:length] for word in words for length in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the cost in bits of the minimum-cost segmentation, or 0 for an empty value."""
        return sum(segment.bits + PATTERN_KIND_BITS for segment in self.explain(value))

    def explain(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation, computed by dynamic programming over prefixes.

        Matches are streamed in order of start position and not retained. Brute-force spans and walks have
        per-character costs, so only the cheapest open candidate of each is tracked. Memory use is three numbers per
        character.
        """
        costs = array("d", [0.0]) + array("d", [inf]) * len(value)
        starts = array("q", [0]) * (len(value) + 1)
        kinds = [""] * (len(value) + 1)
        bits_per_char = brute_force_bits(value)

        def update_best(kind: str, cost: float, start: int, end: int) -> None:
            if cost + PATTERN_KIND_BITS < costs[end]:
                costs[end], starts[end], kinds[end] = (
                    cost + PATTERN_KIND_BITS,
                    start,
                    kind,
                )

        patterns = self.patterns(value)
        best_brute_force = (inf, 0)
        best_walks = [(inf, 0)] * len(KEYBOARD_LAYOUTS)
        pattern = next(patterns, None)
        for pos, step_costs in enumerate(
            zip(*(keyboard_walk_costs(value, layout) for layout in KEYBOARD_LAYOUTS))
        ):
            while pattern and pattern.start == pos:
                update_best(pattern.kind, costs[pos] + pattern.bits, pos, pattern.end)
                pattern = next(patterns, None)
            cost, start = min(best_brute_force, (costs[pos], pos))
            update_best(
                "brute", *(best_brute_force := (cost + bits_per_char, start)), pos + 1
            )
            for layout_idx, step_cost in enumerate(step_costs):
                cost, start = min(
                    best_walks[layout_idx],
                    (costs[max(pos - 2, 0)] + WALK_START_BITS[layout_idx], pos - 2),
                )
                best_walks[layout_idx] = cost + step_cost, start
                update_best("walk", cost + step_cost, start, pos + 1)
        segments, end = [], len(value)
        while end:
            segments.append(
                Segment(
                    kinds[end],
                    starts[end],
                    end,
                    costs[end] - costs[starts[end]] - PATTERN_KIND_BITS,
                )
            )
            end = starts[end]
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Return the word, date and repeat matches in the value, ordered by start position."""
        return merge(
            self._words(value),
            *_match_dates(value),
            *_match_repeats(value),
            key=attrgetter("start"),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value) and (word := normalized[start:end]) in self._prefixes
            ):
                if word in self._ranks:
                    yield Segment(
                        "word",
                        start,
                        end,
                        log2(self._ranks[word])
                        + _substitution_bits(value[start:end], word),
                    )
                end += 1


def brute_force_bits(value: str) -> float:
    """Return the per-character cost of a brute-force search over the character classes that the value uses."""
    alphabet_size = (
        sum(
            size
            for char_class, size in CHARSET_SIZES.items()
            if re.search(char_class, value)
        )
        or 1
    )
    return log2(
        min(alphabet_size, 16)
        if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value)
        else alphabet_size
    )


def _substitution_bits(variant: str, word: str) -> int:
    if variant in (word, word.upper(), word.capitalize()):
        return int(variant != word)
    return 1 + sum(actual != expected for actual, expected in zip(variant, word))


def keyboard_walk_costs(
    value: str, layout: Mapping[str, tuple[int, int]]
) -> Iterator[float]:
    """Yield each character's cost of extending a walk over the previous two; infinity unless both moves are adjacent."""
    prev_key = move = None
    for key in map(layout.get, value):
        prev_move = move
        move = prev_key and key and (key[0] - prev_key[0], key[1] - prev_key[1])
        extends_walk = (
            move in ADJACENT_KEY_OFFSETS and prev_move in ADJACENT_KEY_OFFSETS
        )
        yield STEP_BITS + (move != prev_move) * TURN_BITS if extends_walk else inf
        prev_key = key


def _match_dates(value: str) -> list[Iterator[Segment]]:
    def match_format(regex: re.Pattern, guesses: int) -> Iterator[Segment]:
        for match in regex.finditer(value):
            yield Segment(
                "date", *match.span(1), log2(guesses * (1 if match[1].isdigit() else 4))
            )

    return [match_format(*date_pattern) for date_pattern in DATE_PATTERNS]


def _match_repeats(value: str) -> list[Iterator[Segment]]:
    """Match repeats of the immediately preceding substring. Other segments cover the cost of its first occurrence.

    The repeated unit can have any length. Short periods are checked one by one, and longer ones in doubling ranges.
    """

    def to_segments(runs: Iterator[Run]) -> Iterator[Segment]:
        for period, start, stop in runs:
            unit = value[start - period : start]
            # Skip units that are themselves periodic, since their shorter period covers them.
            if unit not in (unit + unit)[1:-1]:
                for count in range(1, (stop - start) // period + 1):
                    yield Segment(
                        "repeat",
                        start,
                        start + count * period,
                        log2(period * (count + 1)),
                    )

    code_points = np.frombuffer(value.encode("utf-32-le"), "<u4")
    short_period_runs = (
        _find_runs_by_period(code_points, period)
        for period in range(1, min(2 * MIN_PROBE_LENGTH, len(value) // 2 + 1))
    )
    probe_lengths = (
        MIN_PROBE_LENGTH << shift
        for shift in range((len(value) // (4 * MIN_PROBE_LENGTH)).bit_length())
    )
    return [
        *map(to_segments, short_period_runs),
        *(
            to_segments(_find_runs_by_probe(value, code_points, length))
            for length in probe_lengths
        ),
    ]


def _find_runs_by_period(code_points: np.ndarray, period: int) -> Iterator[Run]:
    spans = np.flatnonzero(
        np.diff(
            code_points[period:] == code_points[:-period], prepend=False, append=False
        )
    ).reshape(-1, 2)
    return (
        (period, *span.tolist())
        for span in spans[spans[:, 1] - spans[:, 0] >= period] + period
    )


def _find_runs_by_probe(
    value: str, code_points: np.ndarray, probe_length: int
) -> Iterator[Run]:
    """Find runs whose period is two to four times `probe_length`.

    Each such unit contains an aligned substring of `probe_length`, whose next occurrence gives the period.
    """
    runs, stop = set(), 0
    for pos in range(0, len(value) - 3 * probe_length + 1, probe_length):
        if (
            pos + 3 * probe_length > stop
            and (
                match_pos := value.find(
                    value[pos : pos + probe_length],
                    pos + 2 * probe_length,
                    pos + 5 * probe_length,
                )
            )
            > 0
        ):
            start = match_pos - _common_prefix_length(
                code_points[:pos][::-1], code_points[:match_pos][::-1]
            )
            stop = match_pos + _common_prefix_length(
                code_points[match_pos:], code_points[pos:]
            )
            runs.add((match_pos - pos, start, stop))
    return iter(sorted(runs, key=itemgetter(1)))


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    length = MIN_PROBE_LENGTH
    while not (mismatches := shorter[:length] != longer[: len(shorter[:length])]).any():
        if length >= len(shorter):
            return len(shorter)
        length *= 4
    return int(mismatches.argmax())
