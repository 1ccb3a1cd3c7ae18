"""A persistent index of the XML members of landed archives, for fetching originals by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tallyvolt.layout import KEY
from tallyvolt.operators.archives import (
    find_corrupt_archives,
    member_key,
    only_archives,
    decode_xml_content,
)
from tallyvolt.operators.frames import union_by_name
from tallyvolt.operators.joins import skew_lookup_join
from tallyvolt.operators.scopes import IdList
from tallyvolt.sources.landing import FILE_IDENTITY_COLUMNS, LandingArea
from tallyvolt.storage.versioned import VersionedTable
from tallyvolt.storage.workspace import new_folder_path, scratch, materialize_to_parquet

_ARCHIVES, _MEMBERS = "archive", "member"


class MemberIndex:
    """An index of member offsets for the archives in ``landing``, stored at ``path``.

    An archive redelivered under the same name is reindexed, and entries for replaced or expired
    archives are ignored. Do not run ``update`` concurrently.
    """

    def __init__(self, landing: LandingArea, path: str):
        self.landing = landing
        self._table = VersionedTable(landing.spark, path, "kind")

    def update(self) -> int:
        """Atomically index all new archives and return their count."""
        with scratch(self.landing.spark) as scratch_dir:
            new_archives_df = only_archives(self.landing.listing())
            if self._table.exists():
                new_archives_df = new_archives_df.join(
                    self._entries(_ARCHIVES), FILE_IDENTITY_COLUMNS, "left_anti"
                )
            new_archives_df = scratch_dir.keep(new_archives_df)
            count = new_archives_df.count()
            if count or not self._table.exists():
                kind = when(isnull("member_no"), _ARCHIVES).otherwise(_MEMBERS)
                entries_df = self.landing.ranges.index(new_archives_df, scratch_dir)
                entries_df = entries_df.withColumns({KEY: member_key(), "kind": kind})
                self._table.publish(
                    entries_df.sortWithinPartitions("kind", KEY), replacing=()
                )
        return count

    def members(self) -> DataFrame:
        """Return every member ever indexed: its archive, offset, size and the key in its name."""
        return self._entries(_MEMBERS)

    def damaged(self) -> DataFrame:
        """Return the landed archives that could not be fully indexed, with the reason."""
        listing_df = self.landing.listing()
        return find_corrupt_archives(
            self._entries(_ARCHIVES).join(
                listing_df, FILE_IDENTITY_COLUMNS, "left_semi"
            )
        )

    def originals(self, ids_df: DataFrame) -> DataFrame:
        """Return the members whose names match each distinct ``id_nf3e``, with their XML text.

        The text is null if the content is not valid UTF-8. An unmatched key gets one row of nulls.
        """
        requested_ids = IdList(ids_df)
        min_key, max_key = ids_df.agg(F.min(KEY), F.max(KEY)).first()
        candidates_df = requested_ids.matches(
            self.members().filter(col(KEY).between(min_key, max_key))
        )
        landed_files_df = self.landing.listing().select(*FILE_IDENTITY_COLUMNS)
        matched_df = skew_lookup_join(
            candidates_df, landed_files_df, FILE_IDENTITY_COLUMNS, "left_semi"
        )
        matched_df = materialize_to_parquet(
            matched_df, new_folder_path(self.landing.spark, "members")
        )
        fetched_df = decode_xml_content(
            self.landing.ranges.fetch(matched_df)
        ).withColumn(KEY, member_key())
        unmatched_df = requested_ids.keys().join(
            matched_df.select(KEY).distinct(), KEY, "left_anti"
        )
        columns = KEY, "file_path", "member_no", "data_offset", "size_bytes", "xml_text"
        return union_by_name([fetched_df.select(*columns), unmatched_df])

    def _entries(self, kind: str) -> DataFrame:
        return self._table.read(partitions=[f"kind={kind}"]).drop("kind")
