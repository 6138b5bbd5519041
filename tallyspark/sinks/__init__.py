"""Writers of tallies, keyed JSON documents and Parquet stores."""
