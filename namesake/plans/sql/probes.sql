-- Each kept agent's rarest token among those that the registry holds.
SELECT * FROM agent_tokens JOIN token_holders USING (token)
QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY holders, token) = 1
