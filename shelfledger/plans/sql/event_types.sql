-- The nine event types.
SELECT unnest(['RECEIPT', 'TRANSFER_IN', 'TRANSFER_OUT', 'ADJUSTMENT', 'SALE', 'RETURN',
               'RESERVATION', 'RELEASE', 'FULFILLMENT']) AS event_type
