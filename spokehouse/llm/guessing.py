"""Password strength estimation, measured in the guesses needed by an attacker who tries patterns first.

Follows Wheeler, "Low-Budget Password Strength Estimation" (2016): find the minimum-cost segmentation of the
password into patterns. Costs are log10 guess counts, so they are additive.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import inf, log10

# Common passwords and placeholders, most likely first.
COMMON_PASSWORDS = """
    password admin secret test example changeme default welcome letmein login guest root user token key none null
    true false your here sample dummy placeholder redacted hidden required missing invalid incorrect expired unknown
    iloveyou monkey dragon master shadow sunshine princess football baseball superman batman hunter freedom whatever
    trustno hello love spring summer autumn winter
""".split()

# US keyboard rows, unshifted and shifted, aligned so that a key is adjacent to the same and next column one row up.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")

# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

MIN_WORD, MAX_WORD = 3, 20
MAX_KEYBOARD_WALK_LENGTH = 20
MAX_REPEAT_UNIT = 12

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_SHIFTED_KEYS = set("".join(SHIFTED_KEYBOARD))
_DIRECTIONS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_ANY_YEAR = f"(?:{_YEAR}|[0-9]{{2}})"
_DATE_FIELD_ORDERS = (
    (_ANY_YEAR, _MONTH, _DAY),
    (_DAY, _MONTH, _ANY_YEAR),
    (_MONTH, _DAY, _ANY_YEAR),
)
_DATE_GUESSES = (
    (re.compile(_YEAR), 200),
    (re.compile("|".join(map("".join, _DATE_FIELD_ORDERS))), 100 * 366),
    (re.compile("|".join(map("[-./_]".join, _DATE_FIELD_ORDERS))), 100 * 366 * 4),
)

_ALPHABETS = (("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[^0-9a-zA-Z]", 33))

# The attacker must also guess which of the four kinds of pattern comes next.
_PATTERN_CHOICE_COST = log10(4)

Match = tuple[str, int, float]


class PasswordStrengthEstimator:
    """Estimates guesses from a ranked dictionary: the common passwords, then ``words`` (most frequent first)."""

    def __init__(self, words: Sequence[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), 1)
        }

    def cheapest(self, password: str) -> tuple[float, list[str]]:
        """Return the minimum cost of ``password`` and the segment kinds that achieve it. Runs in linear time."""
        costs = [0.0] + [inf] * len(password)
        backpointers = [(0, "")] * (len(password) + 1)
        for start, candidates in enumerate(self.matches(password)):
            for kind, end, cost in candidates:
                if costs[start] + cost < costs[end]:
                    costs[end], backpointers[end] = costs[start] + cost, (start, kind)
        kinds, position = [], len(password)
        while position:
            position, kind = backpointers[position]
            if kind != "brute_force" or kinds[-1:] != [kind]:
                kinds.append(kind)
        return costs[-1], kinds[::-1]

    def matches(self, password: str) -> Iterator[list[Match]]:
        """Yield, for each position, the kind, end and cost of every segment that can start there."""
        char_cost = log10(
            sum(size for pattern, size in _ALPHABETS if re.search(pattern, password))
            or 1
        )
        repeats = self._repeats(password)
        for start in range(len(password)):
            pattern_matches = [
                *self._words(password, start),
                *_match_dates(password, start),
                *_match_keyboard_walks(password, start),
                *next(repeats),
            ]
            candidates = [
                (kind, end, cost + _PATTERN_CHOICE_COST)
                for kind, end, cost in pattern_matches
            ]
            yield [("brute_force", start + 1, char_cost), *candidates]

    def _words(self, password: str, start: int) -> Iterator[Match]:
        """Yield dictionary matches, scored by rank, doubled per leet substitution and capital (once for all caps)."""
        for end in range(start + MIN_WORD, min(start + MAX_WORD, len(password)) + 1):
            token = password[start:end]
            normalized = token.lower().translate(LEET_SUBSTITUTIONS)
            if normalized in self._ranks:
                capitals = 1 if token.isupper() else sum(map(str.isupper, token))
                substitutions = sum(
                    ord(character) in LEET_SUBSTITUTIONS for character in token
                )
                yield "word", end, log10(
                    self._ranks[normalized] * 2 ** (capitals + substitutions)
                )

    def _repeats(self, password: str) -> Iterator[list[Match]]:
        """Yield, for each position, the maximal repeats of a short unit, scored by unit cost and repeat count."""
        period_ends = [0] * (MAX_REPEAT_UNIT + 1)
        unit_costs = {}
        for start in range(len(password)):
            repeats = []
            for period in range(1, MAX_REPEAT_UNIT + 1):
                end = max(period_ends[period], start + period)
                while end < len(password) and password[end] == password[end - period]:
                    end += 1
                period_ends[period], repeat_count = end, (end - start) // period
                if repeat_count > 1:
                    unit = password[start : start + period]
                    if unit not in unit_costs:
                        unit_costs[unit] = self.cheapest(unit)[0]
                    repeats.append(
                        (
                            "repeat",
                            start + repeat_count * period,
                            unit_costs[unit] + log10(repeat_count),
                        )
                    )
            yield repeats


def _match_dates(password: str, start: int) -> Iterator[Match]:
    if password[start].isdigit():
        for end in range(start + 4, min(start + 10, len(password)) + 1):
            for pattern, guesses in _DATE_GUESSES:
                if pattern.fullmatch(password, start, end):
                    yield "date", end, log10(guesses)


def _match_keyboard_walks(password: str, start: int) -> Iterator[Match]:
    """Yield keyboard walks of three or more adjacent keys, scored by starting key, length, turns and shift presses."""
    moves = []
    for end in range(
        start + 2, min(start + MAX_KEYBOARD_WALK_LENGTH, len(password)) + 1
    ):
        prev_pos = _KEY_POSITIONS.get(password[end - 2])
        curr_pos = _KEY_POSITIONS.get(password[end - 1])
        moves.append(
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if moves[-1] not in _DIRECTIONS:
            return
        if len(moves) > 1:
            turns = len(list(groupby(moves)))
            shifts = sum(
                is_shifted
                for is_shifted, _ in groupby(
                    key in _SHIFTED_KEYS for key in password[start:end]
                )
            )
            yield "walk", end, log10(
                len(_KEY_POSITIONS)
                / 2
                * len(moves)
                * len(_DIRECTIONS) ** turns
                * 2**shifts
            )
