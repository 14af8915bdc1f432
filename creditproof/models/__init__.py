"""Models trained on the portfolio to benchmark the models under validation and to explain drift."""
