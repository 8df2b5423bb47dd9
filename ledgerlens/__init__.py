"""Bitcoin ledger analytics and price modelling on Spark DataFrames.

Modules:
    sources    -- readers and writers for landed tables, raw blocks, explorer pages and CSV exports
    functions  -- column-level helpers: time buckets, date parsing, address encoding, block decoding
    operators  -- DataFrame-in, DataFrame-out building blocks (ledger, graph, features, prices, models)
    plans      -- end-to-end jobs that read a landing folder and return (and write) results
    streaming  -- incremental jobs over landed files and transactions, with checkpoints
"""
