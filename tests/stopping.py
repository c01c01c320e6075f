"""Writers that fail part-way, as a lost disk or a killed job would make them."""

from lakemetrics.sources import sinks, staged


def stop_after(count, data_schema):
    """Stands in for ``replace_partitions``: replaces ``count`` partitions, loses the next, then fails."""
    def write(df, path, partition_by):
        parts = [r.asDict() for r in
                 df.select(*partition_by).distinct().orderBy(*partition_by).limit(count + 1).collect()]
        if count:
            sinks.replace_partitions(df.where(staged.in_partitions(parts[:count])), path, partition_by)
        sinks.empty_partitions(df.sparkSession, path, data_schema, parts[count:])
        raise OSError(f"storage lost after {count} partitions")
    return write
