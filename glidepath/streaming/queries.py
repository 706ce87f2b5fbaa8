"""Queries that run the streaming jobs on a capture's messages.

Each query replays the log in several increments, restarts its job for each one, and returns the job's output table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.models import HOURLY
from glidepath.operators.rows import create_literal_df
from glidepath.sources.capture import CLOCK, SINK_RESTART, Capture
from glidepath.sources.lake import Lake
from glidepath.sources.logs import FolderLog
from glidepath.storage.scratch import new_scratch_folder
from glidepath.streaming.flights import HoldingStream, LostContactStream
from glidepath.streaming.health import FeedHealthStream
from glidepath.streaming.horizon import HourlyStream, StagingStream
from glidepath.streaming.live_map import ActiveCountStream, PositionStream
from glidepath.streaming.results import ResultRefreshStream
