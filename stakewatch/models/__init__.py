"""Models trained on bets and analyst verdicts."""
