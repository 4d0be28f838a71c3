"""Where rows come from and where they go: table scans, CSV shards, messages, stores."""
