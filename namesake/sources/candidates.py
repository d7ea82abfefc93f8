"""Candidate sources for a linking run."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from namesake.operators import replies, search
from namesake.settings import FIRST_HITS, HitWindow
from namesake.sources.lookup import NameLookup

ENRICHED_SCHEMA = f"agent_id bigint, searched_name string, status string, hits {replies.REGISTRY_REPLY_LAYOUT.hits_type}"


class CandidateSource(ABC):
    """Retrieves the candidate registry profiles to score a name against."""

    # True if hits depend only on the name, in which case ``enrich`` doesn't require ``agent_id``.
    answers_by_name = True

    @abstractmethod
    def enrich(self, names: DataFrame) -> DataFrame:
        """Add ``status`` to each (``agent_id``, ``searched_name``) row, plus ``hits`` if the status is ``ok``."""

    def for_agents(self, first_agent_id: int, last_agent_id: int) -> "CandidateSource":
        """Return an equivalent source that may filter out agents outside this inclusive ID range."""
        return self


@dataclass(frozen=True)
class RecordedResponses(CandidateSource):
    """Candidates from a log of registry search responses, using the latest response per agent."""

    responses: DataFrame
    answers_by_name = False

    def enrich(self, names: DataFrame) -> DataFrame:
        return replies.get_current_lookups(names, self.responses)

    def for_agents(self, first_agent_id: int, last_agent_id: int) -> CandidateSource:
        return RecordedResponses(
            self.responses.filter(
                col("agent_id").between(first_agent_id, last_agent_id)
            )
        )


class RegistryTable(CandidateSource):
    """Candidates from a join against a local copy of the registry. ``index`` is an optional prebuilt token index."""

    def __init__(
        self,
        registry: DataFrame,
        index: search.TokenIndex | None = None,
        window: HitWindow = FIRST_HITS,
        max_probe_profiles: int = search.MAX_PROBE_PROFILES,
    ):
        self.registry = registry
        self.index = search.token_index(registry) if index is None else index
        self.window = window
        self.max_probe_profiles = max_probe_profiles

    def enrich(self, names: DataFrame) -> DataFrame:
        return search.registry_hits(
            names, self.registry, self.index, self.window, self.max_probe_profiles
        )


@dataclass(frozen=True)
class LiveRegistry(CandidateSource):
    """Candidates from the registry's search API, which is queried for names with no cached response."""

    lookup: NameLookup

    def enrich(self, names: DataFrame) -> DataFrame:
        return replies.parse_responses(self.lookup.enrich(names))
