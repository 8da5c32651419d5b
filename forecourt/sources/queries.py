"""Queries that exercise the connectors. See ``Tables`` for the ``source`` argument."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import RejectedDataError
from forecourt.periods import YEAR_CLOSE
from forecourt.schemas import ADDRESSES
from forecourt.session import materialize
from forecourt.sources.tables import Tables
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)
