"""ledgerlens: on-chain DEX analytics as Spark DataFrame jobs.

The package turns landed Ethereum swap and transfer data into a star schema
(fact_swaps, fact_transfers, dim_tokens, dim_wallets), rolls it up by hour and
day, and runs the analyses a DEX dashboard needs: volume anomalies, token
flows, wallet segments and protocol health, plus data-quality checks,
incremental refresh and streaming ingest.

Layout:
    functions/  Column expressions (address normalisation, keys, ABI words, money)
    sources/    Typed table readers and sinks
    operators/  DataFrame -> DataFrame transformations, no I/O
    plans/      Named jobs: read the tables under a folder, compose operators, write results
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
