"""Models that predict missing catalogue values. Each trains on movies before a given year and scores the rest."""
