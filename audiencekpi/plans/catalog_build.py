"""The catalog build: landed documents of both generations to one deduplicated catalog."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekpi.operators import catalog as cat
from audiencekpi.session import written_once
from audiencekpi.sources import catalog_documents as docs_src


class CatalogParts:
    """The intermediate tables of a catalog build, for inspection and reports.

    Each part is planned on first use, so a job that needs only the parents never plans
    the folder walk.
    """

    def __init__(self, docs: DataFrame, folder_depth: int = docs_src.DEFAULT_FOLDER_DEPTH):
        self.docs = docs_src.prepare_documents(docs)
        self.folder_depth = folder_depth

    @cached_property
    def parents_v4(self) -> DataFrame:
        return docs_src.flatten_parents_v4(self.docs)

    @cached_property
    def matched_v5(self) -> DataFrame:
        return cat.match_v5_parents(self.parents_v4, docs_src.v5_parent_ids(self.docs))

    @cached_property
    def twins(self) -> DataFrame:
        return cat.rekey_v5_parents(self.matched_v5)

    @cached_property
    def parents(self) -> DataFrame:
        return cat.union_parents(self.parents_v4, self.twins)

    @cached_property
    def folders_v4(self) -> DataFrame:
        return docs_src.flatten_folders_v4(self.docs)

    @cached_property
    def under_roots(self) -> DataFrame:
        # The walk result is small and feeds both the V5 folders and the V5 segments; reading
        # it from a table keeps the plans of everything downstream small.
        return written_once(docs_src.folder_descendants(docs_src.v5_entities(self.docs), self.folder_depth), "catalog-walk")

    @cached_property
    def folders_v5(self) -> DataFrame:
        return docs_src.flatten_folders_v5(self.docs, self.folder_depth, self.under_roots)

    @cached_property
    def folders(self) -> DataFrame:
        return cat.union_generations(self.folders_v4, self.folders_v5)

    @cached_property
    def segments_v4(self) -> DataFrame:
        return docs_src.flatten_segments_v4(self.docs)

    @cached_property
    def segments_v5(self) -> DataFrame:
        return docs_src.flatten_segments_v5(self.docs, self.folder_depth, self.under_roots)

    @cached_property
    def segments(self) -> DataFrame:
        return self.segments_v4.withColumn(cat.SEGMENT_GENERATION, F.lit(0)).unionByName(
            self.segments_v5.withColumn(cat.SEGMENT_GENERATION, F.lit(1))
        )

    @cached_property
    def parent_folders(self) -> DataFrame:
        return cat.join_parent_folders(self.parents, self.folders)

    @cached_property
    def joined(self) -> DataFrame:
        return cat.join_folder_segments(self.parent_folders, self.segments)

    @cached_property
    def cleaned(self) -> DataFrame:
        return cat.clean_catalog(self.joined)

    @cached_property
    def catalog(self) -> DataFrame:
        return cat.dedupe_catalog(self.cleaned)


def catalog_parts(docs: DataFrame, folder_depth: int = docs_src.DEFAULT_FOLDER_DEPTH) -> CatalogParts:
    return CatalogParts(docs, folder_depth)


def build_catalog(docs: DataFrame, folder_depth: int = docs_src.DEFAULT_FOLDER_DEPTH) -> DataFrame:
    """The 12-column catalog: parents, their folders and segments, one row per
    ``(root_folder, folder_id, folder_name, segment_id, segment_name)``."""
    return catalog_parts(docs, folder_depth).catalog
