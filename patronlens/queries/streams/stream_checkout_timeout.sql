-- uses: abandoned_checkouts
SELECT checkout_token, delivery_id, account_id, amount, deadline FROM abandoned_checkouts WHERE status = 'abandoned'
