"""Default settings and the trend detection rule."""

from dataclasses import dataclass

HOUR = 3600
DAY = 86400

# Operating defaults, shared by the batch, live and serving layers.
HISTORY_RATIO = 0.75
WINDOW_SECONDS = 300
RETENTION_SECONDS = 3600
MIN_SUPPORT = 1000
TREND_THRESHOLD = 2.0
SPAN_EPSILON_HOURS = 0.0001
TOP_VOLUME_LIMIT = 20
TOP_RATIO_LIMIT = 15
REFRESH_SECONDS = 5

# Message format limits and fallback values.
MAX_BODY_LENGTH = 500
MAX_MESSAGE_KEY_LENGTH = 256
UNKNOWN = "unknown"
DEFAULT_MESSAGE_KEY = "default"

# Status values for a scored subreddit.
TRENDING = "TRENDING"
NORMAL = "NORMAL"


@dataclass(frozen=True)
class TrendRule:
    """Criteria for classifying a key as trending.

    A key is scored only if it has at least ``min_support`` historical events. It is trending in a
    window of ``window_seconds`` if its event rate is at least ``threshold`` times its baseline rate.
    """

    window_seconds: int = WINDOW_SECONDS
    min_support: int = MIN_SUPPORT
    threshold: float = TREND_THRESHOLD

    def __post_init__(self) -> None:
        if self.window_seconds <= 0:
            raise ValueError(
                f"window_seconds must be positive, not {self.window_seconds}"
            )
        if not self.threshold > 0:
            raise ValueError(f"threshold must be positive, not {self.threshold}")

    @property
    def windows_per_hour(self) -> float:
        """The factor that converts a window count to an hourly rate."""
        return HOUR / self.window_seconds


DEFAULT_RULE = TrendRule()
