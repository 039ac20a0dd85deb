"""Published JSON: event records, year shards, the coverage index and versioned releases."""
