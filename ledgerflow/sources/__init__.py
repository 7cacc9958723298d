"""Sources: index pages, archive catalogs, landed ZIP archives, members, registry, stage files."""
