"""Model explainability at the row, feature and feature-group level."""
