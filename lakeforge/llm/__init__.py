"""Operators that turn a web-scale text corpus into training data: language identification,
licence and secret scans, tokenization, chat formatting, benchmark decontamination, vector
search, WARC archives, near-duplicate groups and shuffled shards.

Each module holds one operator with its own interface; ``queries`` applies them to the
tables of a data folder.  Nothing else in the library depends on this package."""
