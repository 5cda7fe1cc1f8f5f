"""Jobs over a folder of order tables: each reads its inputs, runs operators and writes results."""
