"""Bronze: the append-only history of every load, exactly as delivered."""
