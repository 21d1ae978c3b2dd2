"""Video documents: current state, version history, search and export."""
