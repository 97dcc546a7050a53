"""End-to-end pipeline from CSV files to a loaded star schema."""

from __future__ import annotations

import logging

from starloom.ingest.publisher import publish_folder
from starloom.sources.csv_folder import FILE_PATTERN
from starloom.sources.topics import Topic
from starloom.storage.folder import Folder
from starloom.storage.warehouse import Warehouse
from starloom.streaming.star_load import StarLoad

log = logging.getLogger(__name__)


def publish_and_load(
    csv_folder: Folder,
    topic: Topic,
    warehouse: Warehouse,
    state: Folder,
    pattern: str = FILE_PATTERN,
) -> dict[str, int]:
    """Create the star schema, publish the CSV files, load the topic, and return each table's row count.

    The load is idempotent: rerunning it on the same files leaves the tables unchanged.
    """
    warehouse.create()
    publish_folder(csv_folder, topic, pattern)
    StarLoad(warehouse, state).catch_up(topic.stream(any_order=True))
    counts = warehouse.count_rows()
    log.info("the star now holds %s", counts)
    return counts
