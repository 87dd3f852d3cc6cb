"""Jobs that prepare text corpora for language-model training.

Each module holds one operator as plain functions from DataFrames to
DataFrames, and its table-level query of ``(spark, tables_dir)``:

    quality_model   Kneser-Ney character model trained on trusted text, perplexity cut-offs per language
    simhash         SimHash near-duplicates found through an index of positional bytes
    repeats         passages shared between documents, found by sorting suffixes
    secret_ledger   credentials found once per distinct content and joined to every path
    packing         documents packed into fixed-length token sequences
    warc            Zstandard web archives: writer and validating reader
    neighbors       approximate nearest neighbours by cross-polytope hashing
    word_pieces     subword encoding and decoding as joins against the piece table
    weak_rules      quality rules combined by estimated accuracy
    merkle          a manifest that proves of every row that it belongs and is unchanged
    prefix_trie     openings that conversations share, and the words these save
    page_text       main text of web pages, by the distribution of text over their lines
    toxicity        character n-gram classifier scaled by naive Bayes log-count ratios
"""
