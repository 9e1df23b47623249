"""Default windows and table names shared across analyses."""

from tidewatch.functions.times import HOUR, MINUTE, SECOND
from tidewatch.operators.sliding import SlidingWindow

SLIDING_HOUR = SlidingWindow(length=HOUR, slide=5 * MINUTE)
SLIDING_MINUTE = SlidingWindow(length=MINUTE, slide=5 * SECOND)

RANKINGS_TABLE = "rankings"
