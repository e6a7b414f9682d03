"""Base class for incremental stores."""

from __future__ import annotations

from yearahead.sources.keyed_table import KeyedTable


class Store:
    """Keyed tables holding a result and the inputs needed to update it incrementally."""

    def replaced_folders(self) -> list[str]:
        """List obsolete directories. Stores never delete data, so cleanup is up to the caller."""
        children = (
            attr for attr in vars(self).values() if isinstance(attr, KeyedTable | Store)
        )
        return [path for child in children for path in child.replaced_folders()]
