"""Detection of dataset versions that are no longer referenced.

The library never deletes data. Each run writes new versions alongside the old ones, and the
operator decides how long to retain those for in-flight readers and rollbacks.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from aerostrata.config import PipelineConfig
from aerostrata.sources.datasets import VersionedFolder
from aerostrata.sources.folders import Folder


def find_unreferenced_versions(
    spark: SparkSession, config: PipelineConfig, stream_dirs: Sequence[str] = ()
) -> list[str]:
    """List a pipeline's version folders that are neither current nor referenced by its tables.

    An older version stays referenced while it is the latest release, or holds partitions that later
    updates did not rewrite. ``stream_dirs`` adds the output folders of streaming aggregations.
    """
    namespaces = config.warehouse(spark).namespaces()
    roots = [config.days_dir, config.months_dir]
    parents = (config.charts_dir, config.reports_dir, *stream_dirs)
    for parent in (*parents, *(ns.root for ns in namespaces)):
        roots += [f"{parent}/{name}" for name in Folder(spark, parent).names()]
    locations = (ns.location(table) for ns in namespaces for table in ns.tables())
    referenced_paths = {
        f"{path}/" for loc in locations if loc for path in Folder(spark, loc).matches()
    }

    def is_referenced(version: str) -> bool:
        prefix = f"{Folder(spark, version).path}/"
        return any(path.startswith(prefix) for path in referenced_paths)

    superseded = (
        version
        for root in roots
        for version in VersionedFolder(spark, root).superseded()
    )
    return sorted(version for version in superseded if not is_referenced(version))
