"""DataFrame operators: record decoding, reshaping, ordered scans and suppression."""
