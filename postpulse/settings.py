"""Settings for tracked keywords, post filtering, text cleaning and time zones."""

from dataclasses import dataclass
from datetime import date

from postpulse.functions.search import parse_search

MAX_KEYWORDS = 62


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. The defaults track Indonesian posts about investing.

    Attributes:
        keywords: Financial instruments to track, matched as substrings of lowercased text.
        languages: Language codes retained during curation, matched exactly.
        lake_zone: Time zone for the date partitions of the lake and the fact table.
        mart_zone: Time zone for dates and hours in marts and reports, as a name or an offset.
        excluded_dates: Local dates excluded from time series, such as an incomplete first day.
        edge_chars: Characters stripped from both ends of the text during cleaning.
        line_feed: Replacement for line feeds during cleaning.
        top_users: Number of users in each leaderboard.
        min_posts: Minimum number of posts for an account to be ranked.
        search: Expression used instead of the keywords to filter search results.
        patterns: (keyword, regex) pairs. If a keyword has patterns, the marts count it by regex
            match instead of substring match.
    """

    keywords: tuple[str, ...] = ("saham", "reksadana", "sukuk")
    languages: tuple[str, ...] = ("in",)
    lake_zone: str = "Asia/Jakarta"
    mart_zone: str = "+07:00"
    excluded_dates: tuple[date, ...] = (date(2022, 12, 28),)
    edge_chars: str = "[link]"
    line_feed: str = ""
    top_users: int = 10
    min_posts: int = 2
    search: str | None = None
    patterns: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        if not 1 <= len(self.keywords) <= MAX_KEYWORDS:
            raise ValueError(
                f"give 1 to {MAX_KEYWORDS} keywords; use a watch list for more"
            )
        if len(set(self.keywords)) < len(self.keywords):
            raise ValueError(f"keywords must be distinct: {self.keywords}")
        if not all(keyword and keyword == keyword.lower() for keyword in self.keywords):
            raise ValueError(
                f"keywords must be non-empty and in lower case: {self.keywords}"
            )
        if unknown_keywords := dict(self.patterns).keys() - set(self.keywords):
            raise ValueError(
                f"patterns for what is no keyword: {sorted(unknown_keywords)}"
            )
        if self.search is not None:
            parse_search(self.search)


DEFAULTS = Settings()
