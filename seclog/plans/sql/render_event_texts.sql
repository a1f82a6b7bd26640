SELECT {{log_line}} AS log_line, {{context}} AS context FROM event_history
