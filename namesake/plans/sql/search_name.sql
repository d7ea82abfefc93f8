SELECT agent_id, searched_name FROM kept_agents
