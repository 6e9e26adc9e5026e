"""DataFrame operators: windows, reshaping, cleaning, teams, players, markets, models, bets."""
