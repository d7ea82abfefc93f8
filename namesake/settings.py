"""Keyword lists, thresholds and limits that can be customised per collection."""

from dataclasses import dataclass

# Honorifics that appear in the first-name field instead of a name.
TITLES = (
    "Dr",
    "Father",
    "Reverend",
    "Capt",
    "Captain",
    "Prof",
    "Sir",
    "Mrs",
    "Lord",
    "General",
    "Consul",
    "Professor",
    "Sister",
    "Lt",
    "Lieutenant",
    "Lady",
    "Mme",
    "Mlle",
    "Miss",
    "Ms",
    "Colonel",
    "Col",
)
# Delimiters between the names of team members.
TEAM_SEPARATORS = ("&", " and ")
# Keywords that identify an organisation.
INSTITUTION_KEYWORDS = ("university", "institute", "college", "research")

SCORE_FLOOR = 50
MATCH_THRESHOLD = 70
# Minimum score for two names to count as spelling variants.
CLOSE_SCORE = 90
PERFECT_SCORE = 100

# The registry's search rate limit, shared across all of a client's workers.
CALLS_PER_SECOND = 24
# HTTP status codes for rate limiting and for a missing or expired access token.
HTTP_TOO_MANY_REQUESTS = "429"
HTTP_UNAUTHORISED = "401"


@dataclass(frozen=True)
class CleaningRules:
    """Rules for normalising and rejecting names.

    ``keep_all_scripts`` preserves accented and non-Latin letters, which are removed by default.
    ``look_inside_names`` matches team separators and institution keywords anywhere in a first name. By default
    they must match the entire first name.
    """

    titles: tuple[str, ...] = TITLES
    team_separators: tuple[str, ...] = TEAM_SEPARATORS
    institution_words: tuple[str, ...] = INSTITUTION_KEYWORDS
    keep_all_scripts: bool = False
    look_inside_names: bool = False


DEFAULT_RULES = CleaningRules()
STRICT_RULES = CleaningRules(keep_all_scripts=True, look_inside_names=True)


@dataclass(frozen=True)
class Thresholds:
    """Score thresholds. A candidate below ``floor`` has no best name; one at or above ``pass_mark`` is a match."""

    floor: int = SCORE_FLOOR
    pass_mark: int = MATCH_THRESHOLD

    def __post_init__(self) -> None:
        if not (
            0 <= self.floor <= PERFECT_SCORE and 0 <= self.pass_mark <= PERFECT_SCORE
        ):
            raise ValueError(
                f"thresholds must lie between 0 and {PERFECT_SCORE}: {self}"
            )


@dataclass(frozen=True)
class HitWindow:
    """Pagination for a ranked hit list: skip ``offset`` hits and return up to ``rows``."""

    offset: int = 0
    rows: int = 6

    def __post_init__(self) -> None:
        if self.offset < 0 or self.rows < 1:
            raise ValueError(
                f"a window needs an offset of 0 or more and at least one row: {self}"
            )

    @property
    def last_rank(self) -> int:
        return self.offset + self.rows


FIRST_HITS = HitWindow(offset=0, rows=6)
# Default pagination for requests to the remote registry.
REQUESTED_HITS = HitWindow(offset=4, rows=6)
